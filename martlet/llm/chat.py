"""Conversations as training texts, with turns marked and every assistant text under a loss mask.

A formatted conversation is a row of runs: adjacent turns of one role share a header.

    <|turn|>role\\ntext<|next|>text<|end|>

Control strings start with "<|".  Inside texts and roles "&" is written as "&amp;" and "<|" as "&lt;|",
and a line feed in a role as "&nl;", so nothing that a turn says can end it or start another, and every text can be read back.
All of it is done by Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, NEXT, END = "<|turn|>", "<|next|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<|"), F.lit("&lt;|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("&nl;"))


def unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("&nl;"), F.lit("\n")))


def _merged(turns: Column) -> Column:
    """Adjacent turns of one role as one run: its role and its texts."""
    kind = "array<struct<role:string,texts:array<string>>>"

    def add(runs: Column, turn: Column) -> Column:
        last = F.try_element_at(runs, F.lit(-1))
        own = F.array(turn["text"])
        joined = F.concat(F.slice(runs, 1, F.greatest(F.size(runs) - 1, F.lit(0))),
                          F.array(F.struct(last["role"].alias("role"), F.concat(last["texts"], own).alias("texts"))))
        started = F.concat(runs, F.array(F.struct(turn["role"].alias("role"), own.alias("texts"))))
        return F.when(last["role"] == turn["role"], joined).otherwise(started).cast(kind)

    return F.aggregate(turns, F.array().cast(kind), add)


def _pieces(runs: Column, learnt: str) -> Column:
    """The runs as pieces of the formatted text, each with whether it is learnt."""
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def written(run: Column) -> Column:
        header = piece(F.concat(F.lit(TURN), run["role"], F.lit("\n")), F.lit(False))
        texts = F.flatten(F.transform(run["texts"], lambda text, k: F.array(
            piece(F.when(k > 0, F.lit(NEXT)).otherwise(F.lit("")), F.lit(False)), piece(text, run["role"] == learnt))))
        return F.concat(F.array(header), texts, F.array(piece(F.lit(END), F.lit(False))))

    return F.flatten(F.transform(runs, written))


def _spans(pieces: Column) -> Column:
    """Where the learnt pieces lie: start (from 0) and length in characters."""
    kind = "struct<at:int,spans:array<struct<start:int,length:int>>>"

    def add(done: Column, piece: Column) -> Column:
        length = F.char_length(piece["text"])
        span = F.array(F.struct(done["at"].alias("start"), length.alias("length")))
        spans = F.when(piece["loss"], F.concat(done["spans"], span)).otherwise(done["spans"])
        return F.struct((done["at"] + length).alias("at"), spans.alias("spans")).cast(kind)

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind), add, lambda d: d["spans"])


def format_conversations(turns: DataFrame, learnt: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and ``loss_spans``, the places of the texts to learn.

    ``turns`` holds ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not read.  Turns go
    by number, null numbers first; turns of one number by role, then text.  Null texts and roles count
    as empty, repeated rows stay, and rows without a ``conv_id`` belong to no conversation and are left out.  An empty table gives an empty one.
    """
    role = escape_role(F.coalesce(turns["role"], F.lit("")))
    turn = F.struct(turns["turn"].alias("turn"), role.alias("role"), escape(F.coalesce(turns["text"], F.lit(""))).alias("text"))
    return (turns.where(turns["conv_id"].isNotNull()).groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", _merged(F.col("turns")).alias("runs"))
            .select("conv_id", _pieces(F.col("runs"), learnt).alias("pieces"))
            .select("conv_id", F.array_join(F.col("pieces.text"), "").alias("formatted"), _spans(F.col("pieces")).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns in a formatted text, as an array of ``role`` and ``text``."""
    def literally(mark: str) -> str:
        return rf"\Q{mark}\E"

    def run(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        body = written.substr(F.char_length(role) + 2, F.char_length(written))
        return F.transform(F.split(F.replace(body, F.lit(END), F.lit("")), literally(NEXT), -1),
                           lambda text: F.struct(unescape_role(role).alias("role"), unescape(text).alias("text")))

    runs = F.split(formatted, literally(TURN), -1)
    return F.flatten(F.transform(F.slice(runs, 2, F.size(runs)), run))


def learnt_text(formatted: Column, spans: Column) -> Column:
    """Everything under the loss mask in a row, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back: turns, learnt text and lengths."""
    turns = read_turns(F.col("formatted"))
    said = F.array_join(F.transform(F.col("read"), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_conversations(conversations)
            .select("*", turns.alias("read"), learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
            .select("conv_id", F.size("read").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.char_length("learnt").cast("bigint").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("bigint").alias("formatted_chars")))
