"""The corpus jobs against plain Python over whole small tables, odd rows included."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pyarrow.dataset as ds
import pytest
from tokenizers import Tokenizer

from daybook.llm import corpus


def folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def table(name, kind):
    return ds.dataset(os.path.join(folder(name), f"{kind}.parquet")).to_table().to_pylist()


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def by_id(df, key="doc_id"):
    rows = [r.asDict() for r in df.collect()]
    out = {r[key]: r for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.fixture(params=["sf0.001", "odd"])
def name(request):
    return request.param


def test_quality_counts(spark, name):
    got = by_id(corpus.quality_rules(spark, folder(name)))
    docs = table(name, "documents")
    assert len(got) == len(docs)
    for d in docs:
        text = d["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        seen = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if seen[w] > 1 for j in range(3)}
        want = {
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated),
            "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
        }
        row = got[d["doc_id"]]
        assert {k: row[k] for k in want} == want
        assert not (row["base_failed"] and row["kept"])


def test_shards_are_even_and_gapless(spark, name):
    got = by_id(corpus.shards(spark, folder(name)))
    docs = table(name, "documents")
    assert set(got) == {d["doc_id"] for d in docs}
    for d in docs:
        data = (d["text"] or "").encode()
        assert (got[d["doc_id"]]["size"], got[d["doc_id"]]["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    sizes = Counter(r["shard"] for r in got.values())
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r["shard"], r["slot"]) for r in got.values()) == [(s, i) for s in sorted(sizes) for i in range(sizes[s])]


def known_secrets(text):
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[1]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24])


def test_known_secret_spans(spark, name):
    got = by_id(corpus.secret_spans(spark, folder(name)))
    names = ("assign", "access", "hex")
    for d in table(name, "documents"):
        want = known_secrets(d["text"] or "")
        row = got[d["doc_id"]]
        listed = [f"{names[k]}:{a}:{b}" for a, k, b in want]
        assert [row[f"n_{k}"] for k in names] == [sum(x[1] == i for x in want) for i in range(3)]
        assert row["base_sha256"] == sha(",".join(listed))
        assert [s for s in row["spans"].split(",") if s and not s.startswith("random")] == listed


def normal_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_benchmark_hits(spark, name):
    got = by_id(corpus.decontamination(spark, folder(name)))
    windows = {}
    for item in table(name, "benchmark"):
        words = normal_words(item["text"])
        size = min(13, len(words))
        for i in range(len(words) - size + 1) if words else ():
            windows.setdefault(tuple(words[i : i + size]), set()).add(str(item["item_id"]) if item["item_id"] is not None else "")
    hit_any = 0
    for d in table(name, "documents"):
        words = normal_words(d["text"])
        hit, items = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i : i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        row = got[d["doc_id"]]
        hit_any += bool(hit)
        assert (row["n_words"], row["n_hit"], row["n_items"]) == (len(words), len(hit), len(items))
        assert row["items_sha256"] == sha(",".join(sorted(items)))
        assert row["contaminated"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert hit_any


def test_bpe_equals_the_public_tokenizer(spark, name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = by_id(corpus.bpe_round_trip(spark, folder(name)))
    for d in table(name, "documents"):
        ids = tokenizer.encode(d["text"] or "", add_special_tokens=False).ids
        row = got[d["doc_id"]]
        assert (row["n_tokens"], row["ids_sha256"]) == (len(ids), sha(",".join(map(str, ids))))
        assert row["decoded_sha256"] == sha(tokenizer.decode(ids, skip_special_tokens=False))


def test_chats_read_back(spark, name):
    turns = spark.read.parquet(os.path.join(folder(name), "conversations.parquet"))
    got = by_id(corpus.chat_digests(turns), "conv_id")
    chats = {}
    for r in table(name, "conversations"):
        key = (r["turn"] is not None, r["turn"] or 0, r["role"] or "", r["text"] or "")
        chats.setdefault(r["conv_id"], []).append(key)
    assert set(got) == set(chats)
    for conv, said in chats.items():
        said.sort()
        learnt = "".join(text for *_, role, text in said if role == "assistant")
        row = got[conv]
        assert (row["n_turns"], row["loss_chars"]) == (len(said), len(learnt))
        assert row["turns_sha256"] == sha("".join(f"{role}\n{text}\n" for *_, role, text in said))
        assert row["loss_sha256"] == sha(learnt)


def test_held_out_toxicity(spark):
    scored = by_id(corpus.toxicity_scores(spark, folder("sf0.1")))
    marks = {r["doc_id"]: r["toxic"] for r in table("sf0.1", "labels")}
    rows = [(marks[i], r["predicted"]) for i, r in scored.items() if r["held_out"] and marks.get(i) is not None]
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in scored.items())
    toxic, clean = [p for y, p in rows if y], [p for y, p in rows if not y]
    assert len(toxic) > 50
    assert sum(toxic) >= 0.65 * len(toxic)
    assert sum(clean) <= 0.02 * len(clean)
