import os
import random
from array import array

import corpus_pipeline
from rillflow.llm import bpe
from rillflow.session import job_folder

from .corpus import DOCS, sentence


def test_each_step_takes_effect(spark, scratch_dir):
    rng = random.Random(1)
    texts = [" ".join(sentence(rng, 150)) for _ in range(40)]
    passage, item = " ".join(sentence(rng, 60)), " ".join(sentence(rng, 30))
    texts += [texts[0], passage + " " + texts[1][:200], texts[2][:200] + " " + passage]
    texts += [texts[3][:400] + " " + item, "#$% @@! " * 200]
    rows = [(i, t, "en", "s", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch_dir}/documents.parquet")
    labels = [(i, 1, 0) for i in range(40)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    before = set(os.listdir(job_folder(spark)))
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch_dir).collect()}
    # The last step reads one table; those of the steps before it are gone.
    assert len(set(os.listdir(job_folder(spark))) - before) == 1
    assert set(found) >= set(range(1, 40)) and not {40, 43, 44} & set(found)
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS))
    decoded = b"".join(tokens[t] for t in array("I", bytes(found[42].token_ids)))
    assert decoded.decode() == texts[2][:200] + " "


def test_copies_with_a_fifth_of_new_shingles_go(spark, scratch_dir):
    words = sentence(random.Random(6), 204, vocabulary=10**9)
    # 200 shingles each; 180 of them in common make a similarity of 180 / 220 = 0.82.
    copy = words[:184] + sentence(random.Random(7), 20, vocabulary=10**9)
    docs = spark.createDataFrame([(i, " ".join(t), "en", "s", 0) for i, t in enumerate([words, copy])], DOCS)
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir).collect()] == [0]
