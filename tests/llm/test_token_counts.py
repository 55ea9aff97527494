"""Piece counts against the tokenizer libraries' own segmentation."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models, normalizers
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer

from lexitally.llm.token_counts import PieceCounter, default_vocabulary, read_pieces, token_count


def unigram_reference():
    model = SentencePieceProcessor(model_file=default_vocabulary())
    pieces = [(model.id_to_piece(i), model.get_score(i)) for i in range(model.vocab_size())]
    tokenizer = Tokenizer(models.Unigram(pieces, 0, True))
    tokenizer.normalizer = normalizers.Sequence([normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")])
    return tokenizer


def made_up_texts():
    rng = random.Random(6)
    parts = ["the", "ing", "é", "ß", "日本", "\n", "\t", "  ", " ", " ", "Th", "on", "x", "🙂", "́", "###", "12", "▁"]
    texts = [None, "", " ", "   ", "a", " a ", "\n", "word " * 3000, "z" * 5000]
    return texts + ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(400)]


def counted(spark, texts, vocabulary=None):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {r.id: r.n for r in df.select("id", token_count("text", vocabulary).alias("n")).collect()}


def test_counts_agree_with_the_tokenizer(spark):
    texts = made_up_texts() + ["Tokenizers merge neighbouring pairs of characters, the highest-ranked first."]
    tokenizer = SentencePieceProcessor(model_file=default_vocabulary())
    assert counted(spark, texts) == {i: len(tokenizer.encode(t)) if t else 0 for i, t in enumerate(texts)}


def test_unigram_counts_agree_with_the_tokenizer():
    texts = made_up_texts()
    tokenizer = unigram_reference()
    got = PieceCounter(read_pieces(default_vocabulary())).count(pa.array(texts, pa.string()))
    assert got.tolist() == [len(tokenizer.encode(t).ids) if t else 0 for t in texts]


def test_a_vocabulary_file_says_how_to_segment(spark, tmp_root):
    rng = random.Random(3)
    texts = [" ".join("".join(rng.choices(["ka", "lo", "mir", "ten", "u"], k=3)) for _ in range(12)) for _ in range(200)]
    for kind in ["unigram", "bpe", "char"]:
        path = os.path.join(tmp_root, kind)
        SentencePieceTrainer.train(sentence_iterator=iter(texts), model_prefix=path, model_type=kind, vocab_size=60, hard_vocab_limit=False,
                                   normalization_rule_name="identity", remove_extra_whitespaces=False, minloglevel=2)
        if kind == "char":
            with pytest.raises(ValueError):
                token_count("text", path + ".model")
        else:
            tokenizer = SentencePieceProcessor(model_file=path + ".model")
            assert counted(spark, texts[:50], path + ".model") == {i: len(tokenizer.encode(t)) for i, t in enumerate(texts[:50])}


def test_equal_scores_go_to_the_earlier_start():
    pieces = [("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0)]
    tokenizer = Tokenizer(models.Unigram([("<unk>", 0.0), *pieces], 0, False))
    counter = PieceCounter(pieces)
    for word in ["ab", "aba", "abab", "babab", "aabbaab"]:
        assert counter.pieces(word) == len(tokenizer.encode(word).ids)
