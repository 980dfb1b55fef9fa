"""End-to-end tests for the five-stage corpus pipeline, with one test case per stage."""

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import documents, generate_text, with_clashing_columns
from tillhouse.llm.chunked import get_tokenizer_path
from tillhouse.llm.queries import BYTE_BPE_FILE


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_text = generate_text(1, 80)
    long_text = generate_text(2, 5000)
    footer = generate_text(3, 36)
    unique_text = generate_text(4, 60)
    single_line = generate_text(5, 200, per_line=200)
    rows = [
        *(
            (1, clean_text),
            (2, long_text),
            (3, None),
            (4, ""),
            (5, "too short"),
            (6, clean_text),
        ),
        *((7, f"{generate_text(6, 60)}\n{footer}"), (8, f"{unique_text}\n{footer}")),
        *((9, single_line), (9, single_line), (10, f"{single_line} and more")),
        (11, f"{generate_text(7, 60)} made.up@mail.example", None),
    ]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    token_ids_by_doc = {}
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_BPE_FILE))
    for piece in (
        corpus_pipeline.run(spark, str(tmp_path)).orderBy("doc_id", "piece").collect()
    ):
        assert piece.offset + piece.length <= 2048
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(piece.ids)
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == {
        1: clean_text,
        2: long_text,
        7: f"{generate_text(6, 60)}\n{footer}",
        8: unique_text,
        9: single_line,
        11: f"{generate_text(7, 60)} [EMAIL]",
    }


def test_empty_input_returns_no_rows(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
