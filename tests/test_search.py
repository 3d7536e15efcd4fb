"""Search queries checked against independent SQL over the sample tables."""

import pytest

from crashflow.operators import dump_index
from crashflow.plans import search_jobs as j
from crashflow.session import scratch_path
from crashflow.sources.tables import Tables
from tests.conftest import assert_matches_sql, normalized_rows

CASES = [
    (j.filter_reports_job, j.FILTER_REPORTS_SQL),
    (j.search_text_job, j.SEARCH_TEXT_SQL),
    (j.search_signatures_job, j.SEARCH_SIGNATURES_SQL),
    (j.search_by_version_job, j.SEARCH_BY_VERSION_SQL),
    (j.count_matches_job, j.COUNT_MATCHES_SQL),
    (j.list_reports_job, j.LIST_REPORTS_SQL),
    (j.list_comments_job, j.LIST_COMMENTS_SQL),
    (j.build_frequency_job, j.BUILD_FREQUENCY_SQL),
    (j.signature_profile_job, j.SIGNATURE_PROFILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_search_matches_sql(spark, sf_dir, duck, job, sql):
    assert_matches_sql(job(spark, sf_dir), duck, sql)


def test_search_plugins_runs(spark, sf_dir):
    rows = j.search_plugins_job(spark, sf_dir).collect()
    assert all("flash" in ((r.plugin_name or "") + (r.plugin_filename or "")).lower() for r in rows)


def test_dump_search_matches_sql(spark, sf_dir, duck):
    assert_matches_sql(j.search_dumps_job(spark, sf_dir), duck, j.SEARCH_DUMPS_SQL)


def test_dump_index_grows_by_new_documents_only(spark, sf_dir, capsys):
    archive, index = Tables(spark, sf_dir).processed_crashes, scratch_path(spark, "dump-index")
    first = dump_index.index_dumps(archive.where("uuid < '8'"), index)
    rest = dump_index.index_dumps(archive, index)
    assert first > 0 and rest > 0 and dump_index.index_dumps(archive, index) == 0
    found = dump_index.search_dumps(spark, index, j.DUMP_SEARCHES)
    assert normalized_rows(found.collect()) == normalized_rows(j.search_dumps_job(spark, sf_dir).collect())
    found.explain()
    words_scan = next(line for line in capsys.readouterr().out.splitlines() if "word#" in line and "FileScan" in line)
    assert "PartitionFilters: [bucket" in words_scan and "In(word" in words_scan
