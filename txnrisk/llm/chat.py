"""Turning logged conversations into training text, in built-in functions only.

A chat service often logs the whole history with every request, so one conversation appears as many
snapshots, each a prefix of the next. Training on all of them would overweight opening turns.
Rolling hashes of every turn prefix find the snapshots, and only maximal conversations are rendered.

The input has one row per turn: ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
ignored. Turns are ordered by number, one without a number first. Turns that share a number are
all kept, ordered by their hash, and repeated rows count once. A null role is ``unknown``, a null
text is empty, and a turn without a ``conv_id`` belongs to no conversation and is left out.

So that no task has to hold a very long conversation, each is handled and returned in parts of
``turns_per_part`` turn numbers. An ordinary conversation is the single part 0.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from txnrisk.sources.scratch import stored

TURNS_PER_PART = 1000

_PART_KEYS = ["conv_id", "part"]
# Two independent 64-bit hashes, since one would confuse some of 10^10 prefixes.
_HASH_LANES = ["low", "high"]


class ChatTemplate(NamedTuple):
    """The markers around each turn, by default those of ChatML, and the role that is trained on."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    trained_role: str = "assistant"


CHAT_ML = ChatTemplate()


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Each conversation that no longer one begins with, rendered as text.

    Of equal conversations the one with the least id stays, and ``n_copies`` counts them all. The
    other columns are ``conv_id``, ``part``, ``n_turns``, ``text`` and ``trained_spans``: the
    half-open character ranges of what the trained role says, end marker included. A marker inside
    a turn gets a space after its first character, so that it cannot forge a turn.
    """
    kept = _find_maximal_parts(stored(_prefix_hashes(turns, turns_per_part)))
    parts = _group_turns_into_parts(turns, turns_per_part, "role", "text").join(
        kept, _PART_KEYS
    )

    def rendered(turn: Column) -> Column:
        head = F.concat(
            F.lit(template.start),
            _sanitize_markers(turn["role"], template),
            F.lit("\n"),
        )
        body = F.concat(_sanitize_markers(turn["text"], template), F.lit(template.end))
        is_trained = turn["role"] == template.trained_role
        return F.struct(
            head.alias("head"), body.alias("body"), is_trained.alias("is_trained")
        )

    lines = F.transform(
        "turns", lambda turn: F.concat(turn["head"], turn["body"], F.lit("\n"))
    )
    return parts.withColumn("turns", F.transform("turns", rendered)).select(
        *_PART_KEYS,
        F.size("turns").alias("n_turns"),
        "n_copies",
        F.array_join(lines, "").alias("text"),
        _compute_loss_spans(F.col("turns")).alias("trained_spans"),
    )


def _group_turns_into_parts(
    turns: DataFrame, turns_per_part: int, *fields: str
) -> DataFrame:
    """The ordered, distinct ``turns`` of each part, with their hashes and any further fields."""
    filled = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id",
        F.coalesce(F.expr(f"turn div {turns_per_part:d}"), F.lit(0)).alias("part"),
        "turn",
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    hashes = (
        F.xxhash64(F.lit(lane), "role", "text").alias(lane) for lane in _HASH_LANES
    )
    ordered = F.sort_array(F.collect_set(F.struct("turn", *hashes, *fields)))
    return filled.groupBy(_PART_KEYS).agg(ordered.alias("turns"))


def _prefix_hashes(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """For each turn, the hash of its conversation up to there, and whether it ``is_last``.

    A prefix hash is the XOR of the hashes of its turns and their places. It rolls on within a part,
    and a scan over one row per part carries it from part to part.
    """
    conversation = Window.partitionBy("conv_id").orderBy("part")
    earlier_parts = conversation.rowsBetween(Window.unboundedPreceding, -1)

    def rolled(lane: str, window: WindowSpec) -> Column:
        return F.coalesce(F.bit_xor(lane).over(window), F.lit(0))

    parts = stored(_group_turns_into_parts(turns, turns_per_part))
    starts = parts.select(*_PART_KEYS, F.size("turns").alias("size")).select(
        *_PART_KEYS,
        F.coalesce(F.sum("size").over(earlier_parts), F.lit(0)).alias("start"),
        F.when(F.lead("part").over(conversation).isNull(), F.col("size") - 1).alias(
            "last_place"
        ),
    )
    exploded = parts.join(starts, _PART_KEYS).select(
        "*", F.posexplode("turns").alias("place", "turn")
    )
    place = F.col("start") + F.col("place")
    placed = exploded.select(
        *(
            *_PART_KEYS,
            "place",
            F.col("place").eqNullSafe(F.col("last_place")).alias("is_last"),
        ),
        *(F.xxhash64(place, f"turn.{lane}").alias(lane) for lane in _HASH_LANES),
    )
    totals = placed.groupBy(_PART_KEYS).agg(
        *(F.bit_xor(lane).alias(lane) for lane in _HASH_LANES)
    )
    carry = F.struct(*(rolled(lane, earlier_parts).alias(lane) for lane in _HASH_LANES))
    so_far = Window.partitionBy(_PART_KEYS).orderBy("place")
    return placed.join(
        totals.select(*_PART_KEYS, carry.alias("carry")), _PART_KEYS
    ).select(
        *(*_PART_KEYS, "is_last"),
        *(
            rolled(lane, so_far).bitwiseXOR(F.col("carry")[lane]).alias(lane)
            for lane in _HASH_LANES
        ),
    )


def _find_maximal_parts(prefixes: DataFrame) -> DataFrame:
    """Both sides of the anti-join have each hash once, however common an opening turn is."""
    first = F.min("conv_id").alias("conv_id")
    copies = F.count("*").alias("n_copies")
    whole = prefixes.filter("is_last").groupBy(_HASH_LANES).agg(first, copies)
    continued = prefixes.filter(~F.col("is_last")).groupBy(_HASH_LANES).count()
    maximal = whole.join(continued, _HASH_LANES, "left_anti").drop(*_HASH_LANES)
    return prefixes.select(_PART_KEYS).distinct().join(maximal, "conv_id")


def _sanitize_markers(text: Column, template: ChatTemplate) -> Column:
    for marker in filter(None, (template.start, template.end)):
        text = F.replace(text, F.lit(marker), F.lit(f"{marker[0]} {marker[1:]}"))
    return text


def _compute_loss_spans(turns: Column) -> Column:
    def advance(before: Column, turn: Column) -> Column:
        start = before["length"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        more = F.array_append(
            before["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["is_trained"], more).otherwise(before["spans"])
        return F.struct((end + 1).alias("length"), spans.alias("spans"))

    no_spans = F.array().cast("array<struct<start:int, end:int>>")
    nothing = F.struct(F.lit(0).alias("length"), no_spans.alias("spans"))
    return F.aggregate(turns, nothing, advance)["spans"]
