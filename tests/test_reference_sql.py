"""Every exact library query equals its reference SQL on the small and the odd tables."""

import os

import pytest

from compare import diff, duckdb_for, rows_of_spark, rows_of_sql
from tessera.plans import embeddings, matrices, products, reference_sql, streams, words

QUERIES = {
    "read_indexed_matrix": products.read_indexed_matrix,
    "indexed_line_errors": products.indexed_line_errors_query,
    "matrix_from_table": products.matrix_from_table,
    "random_matrices": products.random_matrices,
    "write_indexed": products.write_indexed_query,
    "write_dense": products.write_dense_query,
    "print_counts": words.print_counts,
    "matrix_cells": products.matrix_cells,
    "streaming_product_job": products.streaming_product_job,
    "batch_product_job": products.batch_product_job,
    "generate_inputs_job": products.generate_inputs_job,
    "table_product_job": products.table_product_job,
    "word_totals_job": words.word_totals_job,
    "multiply_broadcast": products.multiply_broadcast_query,
    "multiply_tiled": products.multiply_tiled_query,
    "matrix_power": products.matrix_power_query,
    "product_digest": products.product_digest,
    "right_matrix_check": products.right_matrix_check,
    "product_job_check": products.product_job_check,
    "embedding_product_cells": embeddings.embedding_product_cells,
    "embedding_assembly": embeddings.embedding_assembly,
    "nearest_vectors": embeddings.nearest_vectors,
    "document_word_totals": words.document_word_totals,
    "document_running_count": words.document_running_count,
    "event_count_windows": streams.event_count_windows,
    "count_windows": streams.count_windows_query,
    "assemble_matrices": streams.assemble_matrices,
    "render_matrices": streams.render_matrices,
    "open_window_rows": streams.open_window_rows_query,
    "window_gaps": streams.window_gaps_query,
    "stream_product_job": streams.stream_products,
    "file_product_job": products.file_products,
    "tokenize": words.line_tokens,
    "word_totals": words.word_totals,
    "running_count": words.running_count,
    "word_count_by_file": words.word_count_by_file,
    "stream_window_latency": streams.stream_window_latency,
    "late_rows": streams.late_rows,
    "inverted_index_job": words.inverted_index_job,
    "file_keywords_job": words.file_keywords_job,
    "gram_matrix_job": matrices.gram_matrix_job,
    "stored_row_errors": matrices.stored_row_errors,
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_for(path)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, tables, name):
    path, con = tables
    want = rows_of_sql(con, getattr(reference_sql, name.upper()))
    got = rows_of_spark(QUERIES[name](spark, path))
    assert got == want, diff(got, want)
