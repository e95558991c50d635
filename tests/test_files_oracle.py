"""Every workbook-listing query equals its reference SQL on DuckDB."""

import pytest

from siterisk.plans import files as q
from siterisk.plans import files_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (q.study_discovery, sql.STUDY_DISCOVERY_SQL),
    (q.feed_file_match, sql.FEED_FILE_MATCH_SQL),
    (q.workbook_schema_profile, sql.WORKBOOK_SCHEMA_PROFILE_SQL),
    (q.file_manifest, sql.FILE_MANIFEST_SQL),
    (q.header_normalize, sql.HEADER_NORMALIZE_SQL),
    (q.drop_unnamed_columns, sql.DROP_UNNAMED_COLUMNS_SQL),
    (q.feed_header_mapping, sql.FEED_HEADER_MAPPING_SQL),
    (q.schema_harmonize, sql.SCHEMA_HARMONIZE_SQL),
    (q.required_fields, sql.REQUIRED_FIELDS_SQL),
    (q.feed_delivery_gaps, sql.FEED_DELIVERY_GAPS_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, tables, query, reference):
    base = request.getfixturevalue(tables)
    assert_same_rows(query(spark, base), base, reference)
