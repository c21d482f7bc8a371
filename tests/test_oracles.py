"""Queries against DuckDB statements of their results, at two scales and on the odd-rows tables."""

import os

import pytest

from ordermill.plans import clean, headers, intake, lines, matching
from tests.compare import assert_same

CASES = [
    (intake.admit_documents, intake.ADMIT_DOCUMENTS_SQL),
    (intake.route_documents, intake.ROUTE_DOCUMENTS_SQL),
    (intake.document_name, intake.DOCUMENT_NAME_SQL),
    (intake.dedupe_uploads, intake.DEDUPE_UPLOADS_SQL),
    (intake.documents, intake.INGEST_PO_FILES_SQL),
    (matching.distinct_catalog, matching.DISTINCT_CATALOG_SQL),
    (matching.scan_catalog, matching.SCAN_CATALOG_SQL),
    (headers.write_stage_with_meta, headers.WRITE_STAGE_WITH_META_SQL),
    (headers.failed_recognitions, headers.FAILED_RECOGNITIONS_SQL),
    (clean.collect_text, clean.COLLECT_TEXT_SQL),
    (lines.drop_empty_rows, lines.DROP_EMPTY_ROWS_SQL),
    (lines.standardize_header, lines.STANDARDIZE_HEADER_SQL),
    (lines.row_has_width, lines.ROW_HAS_WIDTH_SQL),
    (lines.unfold_rows, lines.UNFOLD_ROWS_SQL),
    (lines.validate_cells, lines.VALIDATE_CELLS_SQL),
    (lines.classify_rows, lines.CLASSIFY_ROWS_SQL),
    (lines.tokens, lines.TOKENS_SQL),
    (lines.extract_codes, lines.EXTRACT_CODES_SQL),
    (lines.row_is_multi_value, lines.ROW_IS_MULTI_VALUE_SQL),
    (lines.row_is_valid, lines.ROW_IS_VALID_SQL),
    (lines.row_is_misaligned, lines.ROW_IS_MISALIGNED_SQL),
    (lines.split_row, lines.SPLIT_ROW_SQL),
    (lines.normalize_amount_text, lines.NORMALIZE_AMOUNT_TEXT_SQL),
    (lines.extraction_quality_report, lines.EXTRACTION_QUALITY_REPORT_SQL),
    (matching.normalize_names, matching.NORMALIZE_NAMES_SQL),
    (matching.score_pairs, matching.SCORE_PAIRS_SQL),
    (headers.texts_outside_table, headers.TEXTS_OUTSIDE_TABLE_SQL),
    (headers.extract_header_fields, headers.EXTRACT_HEADER_FIELDS_SQL),
    (headers.merge_header_fields, headers.MERGE_HEADER_FIELDS_SQL),
    (headers.normalize_order_meta, headers.NORMALIZE_ORDER_META_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_its_sql_statement(spark, data_root, scale, query, sql):
    base = os.path.join(data_root, scale)
    assert_same(query(spark, base), base, sql)
