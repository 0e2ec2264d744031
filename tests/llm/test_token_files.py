import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.token_files import FrequencyTable, read_token_files, token_files, write_token_files
from quarry.llm.tokens import PieceEncoder, vocabulary
from tests.llm.rows import ODD, documents, frame


def expected(texts):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k.json"))
    start, out = 0, []
    for doc_id, text in texts:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        out.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    return out


def test_all_documents_come_back(spark, sf_medium):
    texts = sorted((r.doc_id, r.text) for r in documents(spark, sf_medium).collect())
    assert sorted(map(tuple, token_files(spark, sf_medium).collect())) == expected(texts)


def test_odd_rows(spark, tmp_dir):
    for name, rows in (("odd", ODD), ("none", [])):
        write_token_files(frame(spark, rows), f"{tmp_dir}/{name}", vocabulary("word_bpe_49k.json"))
        got = read_token_files(spark, f"{tmp_dir}/{name}").collect()
        assert sorted((r.n_tokens, zlib.crc32(r.ids)) for r in got) == sorted(e[2:] for e in expected([r[:2] for r in rows]))
        starts = sorted((r.start, r.n_tokens) for r in got)
        assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:]))


def test_blocks_round_trip_and_seek():
    rng = np.random.default_rng(2)
    for ids in (np.array([7]), np.full(9000, 3), rng.zipf(1.3, 300_000) % 49408, rng.integers(0, 49408, 200_000)):
        table = FrequencyTable.from_bytes(FrequencyTable.of(ids).to_bytes())
        block, slots = FrequencyTable.of(ids).encode(ids), table.decoder()
        assert (table.decode(block, slots) == ids).all()
        for first in (0, len(ids) // 2, len(ids) - 1):
            assert (table.decode(block, slots, first, first + 5000) == ids[first:first + 5000]).all()
    middle = len(block) // 2
    damaged = block[:middle] + bytes([block[middle] ^ 1]) + block[middle + 1:]
    with pytest.raises(ValueError):
        table.decode(damaged, slots)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pieces_give_the_ids_of_whole_texts(name, spark, sf_small):
    encoder = PieceEncoder(vocabulary(name))
    texts = ["", None, " a", "a  b", "x\ny", "x\n\ny z", "it's 'tis  ok", "a\tb c\t d", "a\x1cb !", "<|endoftext|> hi", "日本 語 é ́x",
             "a \n b", "trail ", "trail\n", "\r\n a", "a 's b", "a\n's", "1 234 5,6", *(r.text for r in documents(spark, sf_small).collect())]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids == (encoder.whole(text) if text else b"")
