"""The jobs on whole folders, with tables that are empty, repeat rows or carry columns of other meaning."""

import pytest
from pyspark.sql import functions as F

from pitchyard.llm import language, lexical_search, near_duplicates, packing, quality, repeated_text, secrets, sharding, token_counts, toxicity, url_filter

JOBS = [
    secrets.document_secrets,
    repeated_text.document_repeats,
    token_counts.document_token_counts,
    quality.document_quality,
    toxicity.document_toxicity,
    language.document_languages,
    near_duplicates.document_near_duplicates,
    sharding.document_shards,
]
CLASHES = ("spans", "size", "shard", "n_words", "kept", "score", "fingerprint", "id", "label", "severity", "n_tokens", "host", "rule")


@pytest.fixture(scope="module")
def folders(spark, sf001, tmp_path_factory):
    """Made-up tables beside given labels: ``empty`` without documents and pages, ``odd`` with rows of all kinds."""
    root = tmp_path_factory.mktemp("corpora")
    given = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "pages", "labels", "benchmark")}
    clashes = {name: F.lit("other") for name in CLASHES}
    long = F.repeat(F.lit("word token=abcdefghijklmnop "), 40_000)
    odd = given["documents"].limit(150)
    odd = odd.unionByName(odd.limit(40)).unionByName(odd.limit(3).withColumn("text", F.lit(None).cast("string")).withColumn("doc_id", F.col("doc_id") + 10_000))
    odd = odd.unionByName(odd.limit(1).withColumn("text", long).withColumn("doc_id", F.lit(20_000).cast("long")))
    pages = given["pages"].limit(50)
    pages = pages.unionByName(pages.limit(5)).unionByName(pages.limit(1).withColumn("html", long))
    for name, tables in {
        "empty": {**given, "documents": given["documents"].limit(0), "pages": given["pages"].limit(0)},
        "odd": {**given, "documents": odd.withColumns(clashes), "pages": pages.withColumns(clashes)},
    }.items():
        for table, rows in tables.items():
            rows.coalesce(2).write.parquet(f"{root}/{name}/{table}.parquet")
    return root


@pytest.mark.parametrize("job", JOBS)
def test_every_document_has_a_row(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0
    rows = job(spark, f"{folders}/odd").select("doc_id").collect()
    ids = spark.read.parquet(f"{folders}/odd/documents.parquet").select("doc_id").collect()
    assert {r.doc_id for r in rows} == {r.doc_id for r in ids}


@pytest.mark.parametrize("job", [packing.document_packing, lexical_search.benchmark_matches])
def test_jobs_with_other_rows(spark, folders, job):
    assert job(spark, f"{folders}/empty").count() == 0
    assert job(spark, f"{folders}/odd").count() > 0


def test_every_page_has_a_verdict(spark, folders):
    assert url_filter.page_verdicts(spark, f"{folders}/empty").count() == 0
    rows = url_filter.page_verdicts(spark, f"{folders}/odd").collect()
    ids = spark.read.parquet(f"{folders}/odd/pages.parquet").select("page_id").distinct()
    assert len({r.page_id for r in rows}) == ids.count()
    assert {r.verdict for r in rows} <= {"allow", "block"}
