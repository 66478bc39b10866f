"""Tests for token files against the tokenizer output and the raw bytes on disk."""

import numpy as np
import pytest
from tokenizers import Tokenizer

from salesmart.llm.tables import WORD_TOKENIZER, tokenizer_path
from salesmart.llm.token_files import (
    EncodingConfig,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_texts,
    generate_text,
    sorted_rows,
)


@pytest.mark.parametrize(
    "name, word_by_word, end_id",
    [(WORD_TOKENIZER, True, 1), ("byte_bpe_50k.json", False, 70_000)],
)
def test_edge_case_texts_round_trip_in_doc_id_order(
    spark, tmp_path, name, word_by_word, end_id
):
    output_dir = str(tmp_path / "with space")
    encoding = EncodingConfig(tokenizer_path(name), end_id, word_by_word)
    write_token_files(documents(spark, make_edge_case_texts()), output_dir, encoding)
    rows = read_token_files(spark, output_dir).orderBy("start").collect()

    tokenizer = Tokenizer.from_file(encoding.tokenizer_path)
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id])
        for doc_id, text in make_edge_case_texts()
    ]
    assert sorted_rows((row.doc_id, row.token_ids) for row in rows) == sorted_rows(
        expected
    )
    doc_ids = [doc_id for doc_id, _ in expected if doc_id is not None]
    assert [row.doc_id for row in rows] == [*sorted(doc_ids), None, None]
    assert [r.start for r in rows] == [
        0,
        *np.cumsum([len(r.token_ids) for r in rows[:-1]]),
    ]


@pytest.fixture
def written(spark, tmp_path):
    docs = documents(spark, [(i, generate_text(i, 40)) for i in range(50)])
    encoding = EncodingConfig(
        tokenizer_path(WORD_TOKENIZER), end_id=1, word_by_word=True
    )
    write_token_files(docs, str(tmp_path), encoding)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), encoding)
    return tmp_path


def test_shards_are_raw_arrays_and_orphan_files_are_ignored(spark, written):
    (written / "shard-000000-lost.tokens").write_bytes(b"left by a failed task")
    shards = spark.read.parquet(str(written / "manifest")).orderBy("shard").collect()
    assert len(shards) > 1
    memmap_rows = []
    for shard in shards:
        tokens = np.memmap(written / f"{shard.name}.tokens", "<u2", "r")
        offsets = np.memmap(written / f"{shard.name}.offsets", "<u8", "r").tolist()
        doc_ids = np.memmap(written / f"{shard.name}.doc_ids", "<i8", "r").tolist()
        assert shard.first_document == len(memmap_rows)
        for doc_id, start, end in zip(doc_ids, offsets, offsets[1:]):
            memmap_rows.append(
                (doc_id, shard.first_token + start, tokens[start:end].tolist())
            )
    assert sorted_rows(memmap_rows) == sorted_rows(
        read_token_files(spark, str(written)).collect()
    )


def test_truncated_shard_raises_error(spark, written):
    shard = next(written.glob("*.tokens"))
    shard.write_bytes(shard.read_bytes()[:-2])
    with pytest.raises(Exception, match="size that the manifest states"):
        read_token_files(spark, str(written)).collect()
