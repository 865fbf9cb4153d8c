"""Every job that has reference SQL agrees with it, on small and on odd tables."""

import pytest

from tests.compare import diff, duck
from triscore import jobs, sql

NAMES = sorted(
    name
    for name in dir(sql)
    if name.isupper()
    and not name.startswith("_")
    and not name.endswith(("_CLASS", "_PATTERN"))
    and isinstance(getattr(sql, name), str)
)


# Jobs most exposed to nulls, repeated rows and dirty text, also run on the odd tables.
ODD = [
    "CORPUS_TOTAL", "DOCUMENT_MODEL_WORDS_ONLY", "GRAM_LINE_RECORDS", "GRAM_ROW_RECORDS", "INVALID_TOKEN_REPORT",
    "MALFORMED_SEQ_ROWS", "MALFORMED_TEXT_LINES_TABLE", "MODEL_BUILD_LINES", "MODEL_BUILD_ROWS",
    "MODEL_BUILD_ROWS_MATCH_COUNT", "NGRAM_COUNTS_ONCE_PER_ROW_KEY", "PREFIX_EXPANSION", "REQUEST_COVERAGE",
    "SAVED_MODEL_REQUEST_ANSWERS", "VOLUME_PROFILE",
]


def test_every_sql_has_a_job():
    missing = [n for n in NAMES if not hasattr(jobs, n.lower())]
    assert missing == []


@pytest.mark.parametrize(
    "folder, name", [("sf0.001", n) for n in NAMES] + [("odd", n) for n in ODD]
)
def test_job_matches_sql(spark, data_dir, folder, name):
    tables_dir = f"{data_dir}/{folder}"
    result = getattr(jobs, name.lower())(spark, tables_dir)
    assert diff(result, duck(tables_dir), getattr(sql, name)) is None
