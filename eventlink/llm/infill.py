"""Fill-in-the-middle texts, from which a model learns to write what lies between two given parts.

A text is a row of units: a word with the white space before it, or white space
alone. A single match of the repeated unit against the whole text keeps the end
of every repetition, which gives the number of units and the character offset of
any cut at once. Two cuts drawn by the document's key split the text into prefix,
middle and suffix, which are put together again in another order behind markers.
"""

from __future__ import annotations

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlink.llm.storage import in_small_batches

_SPACE = r"\x20\x09-\x0D"
# Possessive throughout: the first way to match is the only one, so nothing is kept for another try.
UNITS = regex.compile(rf"([{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++)*+")
PREFIX, SUFFIX, MIDDLE = MARKERS = ("<P>", "<S>", "<M>")
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = 42
# Percent of texts that are rearranged, and percent of these that begin with the suffix.
REARRANGED, BEGIN_WITH_SUFFIX = 50, 80


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in ("n", "prefix", "middle")]))
def _cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text, and characters before the first and between both cuts."""
    rows = []
    for text, a, b in zip(texts.to_pylist(), one.to_pylist(), other.to_pylist(), strict=True):
        ends = UNITS.fullmatch(text).ends(1)
        n = len(ends)
        first, second = (ends[k - 1] if k else 0 for k in sorted((a % (n + 1), b % (n + 1))))
        rows.append((n, first, second - first))
    return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 3, ["n", "prefix", "middle"])


def draws(key: Column, seed: int = SEED) -> list[Column]:
    """Four numbers below 2^32 that depend on nothing but seed and key."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]


def rearrange(df: DataFrame, key: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """Adds ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix first) or
    ``plain``, where ``output`` is the text itself and both lengths are null. A
    null text counts as empty. Empty texts and those that hold a marker stay
    plain, so :func:`restore` always gives back the text. Repeated rows get equal
    results; a null key counts as an empty one. Columns with the added names are
    replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    one, other, chance, order = draws(F.coalesce(F.col(key).cast("string"), F.lit("")), seed)
    marked = F.lit(False)
    for marker in MARKERS:
        marked = marked | F.contains(whole, F.lit(marker))
    form = (
        F.when((whole == "") | marked | (chance % 100 >= REARRANGED), PLAIN)
        .when(order % 100 < BEGIN_WITH_SUFFIX, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    cut = in_small_batches(df).withColumns({"_whole": whole, "_form": form, "_cuts": _cuts(whole, one, other)})
    at, size = F.col("_cuts.prefix").cast("int"), F.col("_cuts.middle").cast("int")
    prefix, middle = F.substring("_whole", F.lit(1), at), F.substring("_whole", at + 1, size)
    suffix = F.substring("_whole", at + size + 1, F.length("_whole"))
    output = (
        F.when(F.col("_form") == PLAIN, F.col("_whole"))
        .when(F.col("_form") == PREFIX_FIRST, F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    )
    moved = F.col("_form") != PLAIN
    return cut.withColumns({
        "n_units": F.col("_cuts.n"), "form": F.col("_form"), "output": output,
        "prefix_chars": F.when(moved, F.col("_cuts.prefix")), "middle_chars": F.when(moved, F.col("_cuts.middle")),
    }).drop("_whole", "_form", "_cuts")


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`rearrange` was given, from its output and form alone."""
    parts = F.split(output, "|".join(MARKERS))
    first, second, middle = (F.get(parts, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == PLAIN, output).when(form == PREFIX_FIRST, F.concat(first, middle, second)).otherwise(F.concat(second, middle, first))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is cut and rearranged, with digests of the output and of the text restored from it."""
    found = rearrange(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
