"""Test selecting documents by key and retrieving labelled texts."""

from courtledger.llm.documents import (
    DOCUMENT_KEY,
    add_text_columns,
    get_labelled_texts,
    select_one_per_key,
    split_by_bitmap,
    exclude_documents,
)
from courtledger.operators.frames import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_ROWS, assert_columns_preserved, documents
from tests.support import assert_rows_equal


def test_bitmap_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(0, 20_000, 20).selectExpr("int(id) AS id")
    candidates_df, unmatched_df = split_by_bitmap(spark.range(20_000), ids_df, "id")
    assert candidates_df.filter("id % 20 = 0").count() == 1000
    assert 18_990 <= unmatched_df.count() == 20_000 - candidates_df.count()


def test_document_keys_handle_null_and_duplicate_ids(odd_docs):
    keys_df = odd_docs.filter("doc_id IS NULL OR doc_id = 9").selectExpr(
        f"{DOCUMENT_KEY} AS key"
    )
    selected_df = select_one_per_key(odd_docs, keys_df.distinct())
    remaining_df = exclude_documents(odd_docs, keys_df)
    assert_rows_equal(selected_df.select("doc_id"), [(9,), (None,), (None,)])
    assert remaining_df.count() == len(EDGE_CASE_ROWS) - 4
    assert selected_df.columns == remaining_df.columns == odd_docs.columns
    assert_columns_preserved(remaining_df)


def test_invalid_utf8_is_replaced_before_reaching_python(spark):
    # A deliberately invalid byte between two letters.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    result_df = add_text_columns(
        invalid_df, lambda texts: [texts.to_pylist()], "seen string"
    )
    assert_rows_equal(result_df.select("seen"), [("a�b",)])


def test_labelled_texts_exclude_invalid_labels_and_unmatched_ids(spark):
    docs_df = documents(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, None), (None, "e"), (6, "f")]
    )
    label_rows = [
        (1, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 1),
        (None, 1),
        (6, 7),
        (99, 1),
    ]
    labels_df = create_small_dataframe(spark, label_rows, "doc_id bigint, toxic int")
    assert_rows_equal(
        get_labelled_texts(docs_df, labels_df, "toxic"), [("a", 0), ("b", 1), (None, 1)]
    )
