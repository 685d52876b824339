"""Token ids and counts against the tokenizers' own libraries on whole texts."""

import random

import pytest
import sentencepiece
import tiktoken

from reportcut.llm import byte_tokens, jobs, piece_counts

SIGNS = ["a", "Zebra", "the", "'s", "'ll", " ", "  ", "\n", "\t", "\r\n", "1", "2024", ".", "...", "é", "é", "ß", "漢字", "한", "😀", "👩‍💻", "▁", " ", "　", "<s>", "<|endoftext|>", "\x00", "־"]


def odd_texts():
    """Texts made up for the tests, mostly of signs that tokenizers treat in ways of their own."""
    rng = random.Random(5)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 80))) for _ in range(400)]
    return [None, "", " ", "   ", "\n\n", "x" * 3000, " " * 3000, "word and " * 2000, *texts]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "own", -1) for i, t in enumerate(odd_texts())], "doc_id long, text string, Decoded string, other int").repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.read_ranks(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_joined_halves_equal_the_whole(ranks):
    codec = byte_tokens._codec(ranks)
    whole = codec.encoding
    for leaf in (2, 7, 64):
        small = byte_tokens.Codec(whole._mergeable_ranks, leaf)
        for text in odd_texts():
            ids = small.encode(text or "").tolist()
            assert ids == whole.encode_ordinary(text or "")
            assert small.decode(ids) == (text or "").encode()


def test_encoded_documents(docs, ranks):
    whole = tiktoken.Encoding("whole", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=byte_tokens._codec(ranks).encoding._mergeable_ranks, special_tokens={})
    out = {r["doc_id"]: r for r in byte_tokens.encoded_documents(docs, ranks).collect()}
    assert len(out) == docs.count()
    for i, text in enumerate(odd_texts()):
        assert out[i]["ids"] == whole.encode_ordinary(text or "") and out[i]["text"] == (text or "")
        assert out[i]["n_tokens"] == len(out[i]["ids"]) and (out[i]["Decoded"], out[i]["other"]) == ("own", -1)
    assert byte_tokens.token_digests(docs.limit(0), ranks).count() == 0


def test_token_counts(docs):
    path = jobs.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    got = {r["doc_id"]: r for r in piece_counts.token_budget(docs, piece_counts.read_model(path), 1000).collect()}
    for i, text in enumerate(odd_texts()):
        n = len(library.encode(text or ""))
        assert (got[i]["n_tokens"], got[i]["n_bytes"], got[i]["over_limit"]) == (n, len((text or "").encode()), n > 1000)
    assert piece_counts.token_budget(docs.limit(0), piece_counts.read_model(path)).count() == 0
