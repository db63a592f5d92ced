"""Chat formatting and web archives: exact round trips over small made-up rows."""

from __future__ import annotations

import hashlib
from types import SimpleNamespace

import pytest

from keytally.llm.chat import ChatCodec, escape, format_turns, formatted_conversations, unescape
from keytally.llm.files import shared_folder
from keytally.llm.tokens import BYTE_VOCABULARY, tokenizer_json
from keytally.llm.warc import digest, read_archives, shard_borders, write_archives

# Made up: texts that spell the marks of the template, with backslashes before them.
ODD_TEXTS = ["", "\\", "</turn>", "\\</turn>\\", "a\\\\<says><turn>\\\\", "\\n </turn", "<|endoftext|> é\u2028😀"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_json(BYTE_VOCABULARY)


@pytest.mark.parametrize("text", ODD_TEXTS)
def test_escapes_are_reversible(text):
    assert unescape(escape(text)) == text


def test_conversations_round_trip(spark, tokenizer):
    rows = [(1, at, "assistant" if at % 2 else "user", text, "x") for at, text in enumerate(ODD_TEXTS)]
    rows += [(None, 0, None, None, "x"), (2, None, "assistant", "b", "x")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, ids string").repartition(3)
    found = {row.conv_id: row for row in formatted_conversations(chats, tokenizer).collect()}
    said = "".join(f"{role}\n{text}\n" for _, _, role, text, _ in rows[:len(ODD_TEXTS)])
    learned = "".join(ODD_TEXTS[1::2])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars) == (len(ODD_TEXTS), len(learned))
    assert found[1].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()
    assert found[None].turns_sha256 == hashlib.sha256(b"\n\n").hexdigest()
    assert formatted_conversations(chats.limit(0), tokenizer).count() == 0


def test_texts_never_hold_reserved_ids(spark, tokenizer):
    chats = spark.createDataFrame([(1, 0, "user", "".join(ODD_TEXTS))], "conv_id long, turn long, role string, text string")
    marks = ChatCodec(tokenizer).marks.tolist()
    ids = memoryview(bytes(format_turns(chats, tokenizer).first().ids)).cast("I").tolist()
    assert [own for own in ids if own in marks] == marks


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/\r\nX: y", "<p>é</p>"), (2, None, None), (3, "u", "<p>é</p>"), (4, "u", ""),
             (None, "u", "<p>é</p>"), (5, "u", "x" * 300_000), (5, "u", "x" * 300_000)]
    frame = spark.createDataFrame([(*page, "z") for page in pages], "page_id long, url string, html string, payload string")
    write_archives(frame.repartition(3), str(tmp_path / "out"), file_bytes=100)
    rows = read_archives(spark, str(tmp_path / "out")).collect()
    first = {"<p>é</p>": 1, "": 2}
    expected = []
    for page_id, _, html in pages:
        data, other = (html or "").encode(), first.get(html or "", page_id)
        revisit = other != page_id
        expected.append((page_id, len(data), digest(data), "revisit" if revisit else "response", other if revisit else None))
    order = lambda row: (row[0] is not None, row[0] or 0)
    assert sorted(((row.page_id, row.payload_bytes, row.payload_digest, row.record_type, row.refers_to)
                   for row in rows), key=order) == sorted(expected, key=order)
    write_archives(frame.repartition(5, "url"), str(tmp_path / "again"), file_bytes=100)
    first, again = ({path.name: path.read_bytes() for path in (tmp_path / name).glob("*.warc.gz")}
                    for name in ("out", "again"))
    assert len(first) > 3 and first == again
    write_archives(frame.limit(0), str(tmp_path / "empty"))
    assert read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_shards_begin_at_the_same_pages_however_these_are_dealt(spark):
    pages = spark.range(0, 3000, 1, 7).selectExpr("id * id AS page_id", "'<p>' AS html")
    borders = shard_borders(pages, 1 << 30)
    assert borders.tolist() == [(47 * at) ** 2 for at in range(1, 64)]
    assert shard_borders(pages.repartition(3), 1 << 30).tolist() == borders.tolist()


def test_a_cluster_needs_a_shared_folder():
    session = SimpleNamespace(conf={}, sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)
