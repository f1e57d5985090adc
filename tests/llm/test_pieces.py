"""Word-piece counts against cutting words one by one; piece ids against the model's own encoder."""

import os
import random
import re

import pytest
import sentencepiece

from casaml.llm.piece_transducer import encode_documents
from casaml.llm.token_counts import count_tokens
from casaml.llm.trie import model_path

ODD = [None, "", " ", "   ", "\n", "a\n\n b\tc  d", " lead", "trail ", "日本語 テキスト", "naïve – “quotes” €", "\x00\x01", "x" * 300, "▁", "a▁b", "🙂🙃 ok", "é", "<s> </s> <0x41>", "1234567890 3.14", "word " * 3000]


@pytest.fixture(scope="module")
def texts(small_dir, spark):
    rng = random.Random(5)
    letters = "abcdeeghiilmnoorsttu  \n.,'éüß0129—"
    made = ["".join(rng.choices(letters, k=rng.randrange(200))) for _ in range(300)]
    return ODD + made + [r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").limit(60).collect()]


def greedy(word, pieces):
    """Pieces of a marked word by trying every length, longest first."""
    at, n = 0, 0
    while at < len(word):
        to = next((to for to in range(len(word), at, -1) if word[at:to] in pieces and (at == 0 or word[at] != "▁")), None)
        if to is None:
            return None
        at, n = to, n + 1
    return n


def test_counts(spark, texts):
    pieces = ["▁", "▁a", "▁ab", "▁abc", "ab", "abcd", "b", "c", "de", "e", "éa", "t", "th", "the", "hex", "▁the", "ttt", "tttu", "u", "s", "st", "sto", "or", "r", "o"]
    want = []
    for i, text in enumerate(texts):
        counts = [greedy("▁" + w, set(pieces)) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "") if "▁" not in w]
        want.append((i, len(counts), sum(c or 1 for c in counts), counts.count(None)))
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    got = sorted(map(tuple, count_tokens(df, pieces).collect()))
    assert [g for g, t in zip(got, texts) if "▁" not in (t or "")] == [w for w, t in zip(want, texts) if "▁" not in (t or "")]


def test_ids_match_the_model(spark, texts):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path(os.environ["TOKENIZER_DIR"]))
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    rows = {r.doc_id: r for r in encode_documents(df, model_path()).collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == (None if text is None else model.encode(text)), text
        assert rows[i].round_trip == (None if text is None else "▁" not in text), text
    assert encode_documents(df.limit(0), model_path()).collect() == []
