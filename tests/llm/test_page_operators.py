"""Operators on pages and vectors, against plain loops. All rows are made up here."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlink.llm import negatives, urls, vectors, warc


def test_url_rules_equal_a_plain_loop(spark):
    given = ["https://a.example.org/es/1", "http://EXAMPLE.org/en/12?x", "x://b.com/fr/", "http://com/de/", "http://notcom/de/", "http://a.org", "http://a.net/é#f",
             "http://www.casino-win.example.net/q", None, "", "no scheme/org/", "a://b://c.org/", "http://b.com/de/a/b#://", "https://x.example.org/en/2", "http://" + "a." * 50_000 + "org/x"]
    pages = spark.createDataFrame(list(enumerate(given)), "page_id long, url string")
    found = {r["page_id"]: r for r in urls.judge_urls(urls.with_canonical(pages).drop("url")).collect()}
    assert len(found) == len(given)
    for i, url in enumerate(given):
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host) :])[0]
        host = host.lower()
        fits = [(len(h + p), h + p, v) for h, p, v in urls.SECTION_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (found[i]["host"], found[i]["path"]) == (host, path)
        assert found[i]["rule"] == (max(fits)[1] if fits else None)
        assert found[i]["verdict"] == (max(fits)[2] if fits else "block" if "casino" in host else "allow")
    assert urls.judge_urls(urls.with_canonical(pages.limit(0)).drop("url")).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    long_one = "é<p>" * 40_000
    pages = [(1, "http://a/", "x" * 100), (2, None, "x" * 100), (3, "http://c/\r\nX: y", "short"), (4, "d", "short"), (5, "e", None), (6, "f", ""), (7, "g", long_one), (0, "h", "x" * 100)]
    warc.register(spark)
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.as_records(df, F.encode(F.coalesce("html", F.lit("")), "UTF-8"), F.sha2("payload", 256))
    records.write.format("warc").mode("append").save(f"{tmp_path}/a")
    found = {r["record_id"]: r for r in spark.read.format("warc").load(f"{tmp_path}/a").collect()}
    assert len(found) == len(pages)
    for page, _, html in pages:
        row, payload = found[f"<urn:page:{page}>"], (html or "").encode()
        revisit = page in (1, 2)
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == ("<urn:page:0>" if revisit else None)
        assert row["payload"] == (None if revisit else payload)
        assert row["payload_digest"] == "sha256:" + hashlib.sha256(payload).hexdigest()


def test_header_filters_skip_payloads(spark, tmp_path):
    warc.register(spark)
    row = {"record_type": "response", "record_id": "<urn:page:1>", "payload": b"x" * 10_000}
    path = tmp_path / "one.warc.gz"
    names = {c: h for c, h in warc.HEADERS.items() if c in row}
    path.write_bytes(b"".join(warc.pack({h: row[c] for c, h in names.items()} | {"WARC-Type": kind}, row["payload"]) for kind in ("response", "other", "response")))
    read = spark.read.format("warc").load(str(tmp_path))
    assert read.filter("record_type = 'other'").count() == 1
    reader = warc.WarcReader(str(tmp_path))
    assert list(reader.pushFilters([warc.EqualTo(("record_type",), "other"), warc.EqualTo(("payload",), b"")])) == [warc.EqualTo(("payload",), b"")]
    with path.open("rb") as file:
        assert sum(len(p) for _, p in warc.unpack(file, lambda h: h["WARC-Type"] == "other")) == 10_000


def test_archives_of_other_tools_are_read(spark, tmp_path):
    # Made-up records as other tools write them: one gzip member each, all in one member, or not packed.
    def record(kind: str, block: bytes, content: str, name: str = "WARC-Type") -> bytes:
        return f"WARC/1.0\r\n{name}: {kind}\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    page = "é\r\n\r\n<p>".encode() * 2_000
    records = [record("warcinfo", b"software: x\r\n", "application/warc-fields"), record("response", b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n" + page, "application/http; msgtype=response"),
               record("revisit", b"", "application/http", "warc-type"), record("resource", b"plain", "text/plain")]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "c.warc").write_bytes(b"".join(records))
    warc.register(spark)
    for path in tmp_path.iterdir():
        read = spark.read.format("warc").load(str(path))
        assert [(r["record_type"], r["payload"]) for r in read.collect()] == [("warcinfo", b"software: x\r\n"), ("response", page), ("revisit", None), ("resource", b"plain")]
        assert [bytes(r["payload"]) for r in read.filter("record_type = 'resource'").collect()] == [b"plain"]


def test_repeated_pages_utc_dates_and_overwriting(spark, tmp_path):
    warc.register(spark)
    rows = [(1, "b", "x" * 100), (1, "b", "x" * 100), (1, "a", "y"), (2, "c", "y" * 100), (None, "d", "z")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        records = warc.as_records(df, F.encode("html", "UTF-8"), F.sha2("payload", 256))
        records.write.format("warc").mode("overwrite").save(f"{tmp_path}/a")
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    found = spark.read.format("warc").load(f"{tmp_path}/a").collect()
    assert sorted((r["record_id"], r["target_uri"]) for r in found) == [("<urn:page:1>", "a"), ("<urn:page:2>", "c")]
    now = dt.datetime.now(dt.timezone.utc)
    assert all(abs(now - dt.datetime.fromisoformat(r["date"])) < dt.timedelta(minutes=5) for r in found)
    with pytest.raises(Exception, match="already holds archives"):
        records.write.format("warc").mode("overwrite").save(f"{tmp_path}/a")
    empty = warc.as_records(df.limit(0), F.encode("html", "UTF-8"), F.sha2("payload", 256))
    assert empty.count() == 0


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    data = rng.normal(size=(700, 16)).astype(np.float32)
    data[100:180] = data[3]  # a vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    rows += [(900, None), (1000, [0.0] * 16), (1100, [float("nan")] * 16), (1200, [None] * 16), (1300, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in vectors.nearest(df, df.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(found) == {0, 100, 200, 300, 400, 500, 600}
    right = 0
    for query, got in found.items():
        distance = np.sqrt(((data.astype(float) - data[query]) ** 2).sum(1))
        best = [int(i) for i in np.lexsort((np.arange(700), distance)) if i != query][:10]
        right += len(set(best) & {i for i, _ in got})
        assert np.allclose([s for _, s in got], distance[[i for i, _ in got]])
    assert right >= 0.9 * 70
    # repeated rows, and vectors that sort later under a key that exists, take nobody's place
    other = [(i, (v + 100).tolist()) for i, v in enumerate(data[:300])]
    twice = df.unionByName(df).unionByName(spark.createDataFrame(other, df.schema))
    again = vectors.nearest(twice, twice.filter("vec_id % 100 = 0")).collect()
    assert len(again) == 70 == len({(r["query_id"], r["vec_id"]) for r in again})
    assert len({(r["query_id"], r["vec_id"]) for r in again} & {(q, i) for q, got in found.items() for i, _ in got}) >= 0.9 * 70
    assert vectors.nearest(df.limit(0), df.limit(0)).count() == 0
    assert vectors.nearest(df.filter("vec_id < 4"), df.filter("vec_id = 0")).count() == 3


@pytest.mark.parametrize("size", [1, 8, 13, 64])
def test_estimates_from_packed_bits_are_inner_products_of_signs(size):
    rng = np.random.default_rng(size)
    queries, signs = rng.normal(size=(5, size)), rng.integers(0, 2, (40, size))
    found = vectors.inner_products(queries, np.packbits(signs, axis=1))
    assert np.allclose(found, queries @ (signs.T * 2 - 1) / np.sqrt(size), atol=1e-5)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "SLAB_ROWS", 150)
    monkeypatch.setattr(negatives, "PAGE_ROWS", 8)
    rng = np.random.default_rng(3)
    for scale in (9, 1 << 29):  # the larger ones need whole-number arithmetic
        data = rng.integers(-scale, scale, (500, 6)) + scale // 2
        data[40:70] = data[3]  # ties
        data[0] = 0
        label = rng.choice([1, 1, 1, 2, 3], 500)
        rows = [(i, int(g), v.tolist(), "x") for i, (g, v) in enumerate(zip(label, data, strict=True))]
        odd = [(900, None, [1] * 6, "x"), (1000, 1, None, "x"), (1100, 2, [1, None, 1, 1, 1, 1], "x"), (1200, 1, [], "x"), (1300, 1, [7], "x"), (None, 1, [1] * 6, "x")]
        df = spark.createDataFrame(rows + odd + rows[:9], "vec_id long, label int, embedding array<long>, score string")
        found = negatives.hard_negatives(df, df.filter("vec_id % 25 = 0"))
        want = set()
        for a in range(0, 500, 25):
            score = data @ data[a]
            order = np.lexsort((np.arange(500), -score))
            for p in [i for i in order if label[i] == label[a] and i != a][:5]:
                fit = [i for i in order if label[i] != label[a] and 80 * int(score[p]) <= 100 * int(score[i]) <= 100 * int(score[p])]
                want |= {(a, int(p), k, int(i), int(score[p]), int(score[i])) for k, i in enumerate(fit[:5], 1)}
        assert sorted(map(tuple, found.collect())) == sorted(want) and want
    assert negatives.hard_negatives(df.limit(0), df.limit(0)).count() == 0
