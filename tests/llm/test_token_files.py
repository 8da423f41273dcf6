"""Test token file contents against the ``tokenizers`` library, and their on-disk layout."""

import zlib
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.text_encoder import TextEncoder
from tillhouse.llm.token_files import (
    TokenFile,
    read_documents,
    read_manifest,
    write_token_files,
)


def reference_token_ids(
    texts, tokenizer_name: str = queries.BYTE_TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


@pytest.mark.parametrize("name", [queries.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer_on_fuzzed_texts(name):
    rng = np.random.default_rng(0)
    fragments = [
        *" " * 4,
        "\n",
        "\t",
        "\u00a0",
        "\u2003",
        "\x85",
        "\x1c",
        *"aZéà×я漢1!.,",
        "'s",
        "the",
        "<|endoftext|>",
    ]
    encoder = TextEncoder(
        Tokenizer.from_file(queries.get_tokenizer_path(name)).to_str()
    )
    for _ in range(3):
        texts = ["".join(rng.choice(fragments, rng.integers(12))) for _ in range(2000)]
        assert encoder.encode(pa.array(texts)).to_pylist() == reference_token_ids(
            texts, name
        )


def test_token_files_query_matches_reference_tokenizer(spark, data_root, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            row.text
            for row in queries.table(
                spark, data_root / "sf0.001", "documents"
            ).collect()
        ),
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    token_arrays = [
        np.array([*ids, queries.END_ID], "<u4") for ids in reference_token_ids(texts)
    ]
    starts = accumulate(map(len, token_arrays), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for doc_id, (tokens, start) in enumerate(zip(token_arrays, starts))
    ]
    assert sorted(queries.token_files(spark, str(tmp_path)).collect()) == expected


def test_sequences_have_fixed_length_and_reads_are_zero_copy(spark, tmp_path):
    texts = [generate_text(seed, seed * 7 % 40) for seed in range(30)]
    tokenizer_path = queries.get_tokenizer_path(queries.BYTE_TOKENIZER)
    write_token_files(
        documents(spark, texts),
        str(tmp_path),
        tokenizer_path,
        70_000,
        16,
        batch_sequences=3,
        files=4,
    )
    token_stream = []
    for entry in sorted(read_manifest(spark, str(tmp_path)).collect()):
        source = pa.memory_map(str(tmp_path / entry.file))
        token_file, file_buffer = TokenFile(source), source.read_buffer()
        assert (entry.tokens_before, entry.n_sequences) == (
            len(token_stream),
            len(token_file),
        )
        for i, (ids, mask) in enumerate(token_file):
            assert len(ids) == len(mask) == 16 and (
                mask.false_count == 0 or i == len(token_file) - 1
            )
            assert all(
                0 < address - file_buffer.address < file_buffer.size
                for address in (ids.ctypes.data, mask.buffers()[1].address)
            )
            token_stream += ids[mask.to_pylist()].tolist()
    assert token_stream == list(
        chain.from_iterable([*ids, 70_000] for ids in reference_token_ids(texts))
    )
    with pytest.raises(Exception, match="exists"):
        write_token_files(documents(spark, texts), str(tmp_path), tokenizer_path, 2)


@pytest.mark.parametrize(
    "rows, stored",
    [([], []), ([(5, "a"), (None, None), (5, "a")], [(None, 0), (5, 1), (5, 3)])],
)
def test_handles_edge_case_rows_and_ignores_files_from_failed_attempts(
    spark, tmp_path, rows, stored
):
    docs = with_conflicting_columns(documents(spark, rows))
    write_token_files(
        docs, str(tmp_path), queries.get_tokenizer_path(queries.BYTE_TOKENIZER), 2
    )
    (tmp_path / "tokens-000000-lost.arrow").write_bytes(b"ARROW1")
    assert [
        (row.doc_id, row.start)
        for row in read_documents(spark, str(tmp_path)).sort("start").collect()
    ] == stored


def test_duplicate_rows_are_split_across_files(spark, tmp_path):
    docs = documents(spark, [(5, "a")] * 400, partitions=8)
    write_token_files(
        docs,
        str(tmp_path),
        queries.get_tokenizer_path(queries.BYTE_TOKENIZER),
        2,
        files=4,
    )
    assert (
        max(
            entry.n_documents for entry in read_manifest(spark, str(tmp_path)).collect()
        )
        < 200
    )
    assert sorted(
        row.start for row in read_documents(spark, str(tmp_path)).collect()
    ) == list(range(0, 800, 2))
