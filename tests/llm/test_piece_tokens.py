"""Token ids and decoded texts must equal those of the sentencepiece library."""

import hashlib
import os
import random
import re
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tradelens.llm.piece_tokens import PieceModel, decode, decode_ids, document_tokens, encode

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=str(MODEL))


def odd_texts():
    draw = random.Random(11)
    letters = "".join(draw.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(30_000))
    mixed = "".join(chr(draw.choice([draw.randrange(1, 0x250), draw.randrange(0x4E00, 0x9FFF), draw.randrange(0x1F600, 0x1F640)])) for _ in range(5_000))
    return [None, "", " ", "   ", "a", " a", "a\n\n\n   b ", "x" + " " * 77 + "y", "a" * 5_000, "ab" * 3_000, "▁▁a▁", "é" * 50, "日本語のテキスト" * 40,
            "a\x00b\x01", "<s>a</s><unk>", "𐍈ﬁ①", letters, mixed, "The same words again and again. " * 40_000, "a", ""]


def test_ids_and_texts_equal_the_library(spark, library):
    texts = odd_texts()
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    ids = rows.select("n", encode(F.col("text"), MODEL).alias("ids"))
    found = ids.select("n", "ids", decode(F.col("ids"), MODEL).alias("back")).orderBy("n").collect()
    for text, row in zip(texts, found, strict=True):
        wanted = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, dtype="<u4").tolist() == wanted
        assert row.back == library.decode(wanted)


def test_ids_without_begin_and_end(spark, library):
    row = spark.createDataFrame([("some text",)], "text string").select(encode(F.col("text"), MODEL, begin=False, end=False)).first()
    assert np.frombuffer(row[0], dtype="<u4").tolist() == library.encode("some text")


def test_any_ids_decode_as_in_the_library(library):
    model, draw = PieceModel(MODEL.read_bytes()), random.Random(5)
    for _ in range(2_000):
        ids = [draw.randrange(draw.choice([10, 300, model.size])) for _ in range(draw.randrange(9))]
        assert decode_ids(model, np.array(ids, dtype=np.int64)) == library.decode(ids)


def test_null_ids_and_no_rows(spark):
    nothing = spark.createDataFrame([(None,)], "ids binary").select(decode(F.col("ids"), MODEL).alias("t"))
    assert nothing.first().t is None
    assert nothing.where("false").count() == 0


def test_document_tokens_of_whole_table(spark, library, tmp_path):
    rows = [(n, text, "clashing") for n, text in enumerate(odd_texts())]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in document_tokens(spark, str(tmp_path), MODEL).collect()}
    assert len(found) == len(rows)
    for n, text, _ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert found[n].n_tokens == len(ids)
        assert found[n].ids_sha256 == hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest()
        assert found[n].decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_texts_are_encoded_once_for_ids_and_decoding(spark, tmp_path):
    spark.createDataFrame([(1, "some text")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    plan = document_tokens(spark, str(tmp_path), MODEL)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"encoded\(", plan)) == len(re.findall(r"decoded\(", plan)) == 1


def test_decoding_can_keep_the_ids(spark):
    rows = spark.createDataFrame([(1, "some text"), (2, ""), (3, None)], "n int, text string").withColumn("ids", encode(F.col("text"), MODEL))
    rows = rows.withColumn("ids", F.when(F.col("n") < 3, F.col("ids")))
    found = rows.select("ids", decode(F.col("ids"), MODEL, keep_ids=True).alias("both")).collect()
    assert all(r.both.ids == r.ids for r in found)
    assert sorted((r.both.text for r in found), key=str) == ["", None, "some text"]
