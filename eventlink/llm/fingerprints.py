"""Document fingerprints by threshold-scaled sketches of word shingles.

Every run of five words is hashed, and a sketch keeps all hashes below a fixed
fraction of the hash range. Which hashes stay depends on nothing but the words, so
a sketch grows with its text, two sketches can be compared however unequal their
texts are, and the sketch of several texts is the union of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlink.llm.licences import words_of

SHINGLE_WORDS = 5
# One in so many shingles is kept.
SCALE = 4
# Hashes are signed, so the lowest fraction ends here.
LIMIT = -(1 << 63) + (1 << 64) // SCALE


def with_sketches(df: DataFrame, sketches: dict[str, Column]) -> DataFrame:
    """Adds a column of sorted distinct hashes for each text in ``sketches``, under its name there.

    A text of fewer than five words is one shingle. Where no hash lies below the
    limit, the smallest one is kept, so that only texts without words (null and
    empty ones included) have an empty sketch. Letter case and punctuation don't
    count. Repeated rows get equal sketches; columns with the given names are
    replaced.
    """
    for name, text in sketches.items():
        words = df.withColumn("_words", words_of(text))
        starts = F.sequence(F.lit(0), F.greatest(F.size("_words") - SHINGLE_WORDS, F.lit(0)))
        hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE_WORDS)]))
        hashed = words.withColumn("_hashes", F.when(F.size("_words") > 0, hashes).otherwise(F.array().cast("array<long>")))
        kept = F.filter("_hashes", lambda h: h < LIMIT)
        least = F.array_compact(F.array(F.array_min("_hashes")))
        sketch = F.when(F.size("_kept") > 0, F.sort_array(F.array_distinct("_kept"))).otherwise(least)
        df = hashed.withColumn("_kept", kept).withColumn(name, sketch).drop("_words", "_hashes", "_kept")
    return df


def merged(one: Column, other: Column) -> Column:
    """The sketch of two texts taken together."""
    return F.sort_array(F.array_union(one, other))


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of the shingles of both texts that they have in common (Jaccard), from 0 to 1.

    Two empty sketches are alike.
    """
    together = F.size(F.array_union(one, other))
    return F.when(together == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / together)


def containment(part: Column, whole: Column) -> Column:
    """Estimated share of the shingles of ``part`` that ``whole`` has too, from 0 to 1; an empty one is contained."""
    return F.when(F.size(part) == 0, 1.0).otherwise(F.size(F.array_intersect(part, whole)) / F.size(part))


def as_text(sketch: Column) -> Column:
    """A sketch as one string, of 16 hexadecimal digits a hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), "")
