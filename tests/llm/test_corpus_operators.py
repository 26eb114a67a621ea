"""Deduplication, decontamination, packing and classifiers against plain versions on small rows."""

import os
import random
import re
import textwrap
import tracemalloc
import zlib
from itertools import combinations

import pyarrow as pa

from tallyflow.llm import exact_dedup, language, packing, toxicity
from tallyflow.llm.decontamination import contaminated_documents
from tallyflow.llm.near_dedup import near_duplicate_groups
from tests.compare import assert_same_rows


def test_exact_copies_match_sql(spark, tables_dir):
    assert_same_rows(exact_dedup.documents_by_digest(spark, tables_dir), exact_dedup.DOCUMENTS_BY_DIGEST_SQL, tables_dir)


def _shingles(text, size=2):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return {tuple(words)} if words else set()
    return {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}


def test_near_duplicate_groups_are_those_of_all_pairs(spark):
    rng = random.Random(11)
    words = [f"w{k}" for k in range(300)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two")]
    for group in range(12):
        text = rng.choices(words, k=rng.randint(20, 90))
        for copy in range(rng.choice([1, 2, 9])):
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = rng.choice(words)
            rows.append((group * 20 + copy, rng.choice([" ", "\t"]).join(text)))
    rng.shuffle(rows)
    sets = {doc_id: _shingles(text) for doc_id, text in rows}
    component = {doc_id: doc_id for doc_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = {k: new if v == old else v for k, v in component.items()}
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id bigint, text string, size int")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(docs, shingle_words=2).collect()}
    assert found == {k: (len(sets[k]), component[k], component[k] == k) for k in sets}


def test_changed_numbers_and_names_still_match_a_benchmark_question(spark):
    # Made-up questions for this test.
    item = "Yesterday the farmer Anna sold 12 baskets of apples and then bought 3 new ladders for the old orchard"
    changed = item.replace("Anna", "Peter").replace("12", "47").replace("3 ", "8 ")
    benchmark = spark.createDataFrame([(7, item), (8, None), (None, item)], "item_id bigint, text string")
    docs = spark.createDataFrame([(1, f"Some words first. {changed}. And some after."), (2, "The farmer sold nothing today at all"),
                                  (3, None), (4, "")], "doc_id bigint, text string")
    assert [(r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect()] == [(1, 7)]


def test_names_at_sentence_starts_case_and_line_breaks_do_not_hide_a_question(spark):
    # Made-up questions for this test.
    item = ("Anna picks 14 pears in the garden behind the house. Bruno carries twice as many to the market before noon. "
            "Clara eats 3 of them on the way home. How many pears are left for the cake?")
    renamed = item.replace("Anna", "Doris").replace("Bruno", "Emil").replace("Clara", "Frida")
    names = "Yesterday Anna met Bruno and Clara near Dover, and then Anna gave Clara the 3 old maps that Bruno drew in Essex"
    twice = "Anna has 5 red hats in a box. Anna has 7 blue hats on a shelf. How many hats are there?"
    benchmark = spark.createDataFrame([(1, item), (2, names), (3, twice)], "item_id bigint, text string")
    texts = {1: renamed, 2: item.lower(), 3: item.upper(), 4: textwrap.fill(renamed, 40), 5: names.lower(),
             6: textwrap.fill(names, 20).replace("\n", " \n  "), 7: twice.replace("Anna", "Doris"),
             8: twice.replace("Anna", "Doris", 1).replace("Anna", "Emil"), 9: item.replace("How many", "So how many")}
    docs = spark.createDataFrame([*texts.items()], "doc_id bigint, text string")
    found = sorted((r.doc_id, r.item_id) for r in contaminated_documents(docs, benchmark).collect())
    assert found == [(1, 1), (2, 1), (3, 1), (4, 1), (5, 2), (6, 2), (7, 3), (9, 1)]


def test_packed_pieces_hold_every_token_once(spark):
    rng = random.Random(2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    texts = {k: " ".join(rng.choices(["Plain", "words,", "ünïcode", "3.14", "...", "don't"], k=rng.choice([0, 3, 700, 4000]))) for k in range(40)}
    docs = spark.createDataFrame([*texts.items(), (99, None)], "doc_id bigint, text string")
    rows = packing.packed_documents(docs, path).collect()
    sequences = {}
    for row in rows:
        ids = tokenizer.encode(texts.get(row.doc_id, ""), add_special_tokens=False).ids + [0]
        part = ids[row.start:row.start + row.length]
        assert len(part) == row.length and row.start == 2048 * row.piece
        assert row.ids_crc32 == zlib.crc32(b"".join(number.to_bytes(4, "little") for number in part))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_classifiers_do_well_on_held_out_documents(spark, tables_dir):
    spark.read.parquet(f"{tables_dir}/documents.parquet").createOrReplaceTempView("all_documents")
    spark.read.parquet(f"{tables_dir}/labels.parquet").createOrReplaceTempView("all_labels")
    toxicity.documents_by_toxicity(spark, tables_dir).createOrReplaceTempView("toxic_scores")
    language.documents_by_language(spark, tables_dir).createOrReplaceTempView("languages")
    toxic = spark.sql("SELECT avg(int(predicted = toxic)) FROM toxic_scores JOIN all_labels USING (doc_id) WHERE held_out").first()[0]
    right = spark.sql("SELECT avg(int(lang_pred = lang)) FROM languages JOIN all_documents USING (doc_id) "
                      "WHERE held_out AND lang IS NOT NULL AND lang_pred <> 'und'").first()[0]
    assert toxic > 0.9
    assert right > 0.9


def test_counting_ngrams_needs_little_memory():
    rng = random.Random(5)
    texts = ["".join(rng.choices("abcdefgh ", k=4000)) for _ in range(500)]
    batch = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([k % 2 for k in range(500)], pa.int32())], names=["text", "toxic"])
    tracemalloc.start()
    counted = next(toxicity._class_counts(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counted.num_rows > 0
    assert peak < 60_000_000
