"""Format conversations for fine-tuning as text segments with a loss mask, and validate their role order."""

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    flatten,
    isnull,
    lag,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    try_element_at,
    url_decode,
    url_encode,
    when,
    zeroifnull,
    zip_with,
)

from mastmeter.llm.documents import text_or_empty

# The state before the first turn. After a turn, the state is that turn's role.
START_STATE = "<start>"

# Maximum turn numbers per block, which limits how much of one conversation is sorted in a window partition.
TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the turn delimiters, the roles included in the loss, and the state machine of valid role transitions.

    A turn is rendered as `header` with {role} substituted, then its text, then `footer`. All control strings start
    with the two-character prefix `lead`. In turn text, the prefix is escaped by inserting a backslash between its
    characters, in addition to any already there. This prevents turn injection and is reversible. Roles are URL-encoded.
    """

    header: str
    footer: str
    lead: str
    transitions: Mapping[str, Collection[str]]
    final_states: Collection[str]
    learned_roles: Collection[str] = ("assistant",)
    learn_footer: bool = False

    def __post_init__(self) -> None:
        if len(set(self.lead) - {"\\"}) != 2 or len(self.lead) != 2:
            raise ValueError(
                "the lead must be two different characters other than a backslash"
            )
        if self.header.count("{role}") != 1 or not (self.header + self.lead).startswith(
            self.lead
        ):
            raise ValueError("the header must begin with the lead and hold {role} once")
        if not self.footer.startswith(self.lead):
            raise ValueError("the footer must begin with the lead")

    def escape(self, text: Column) -> Column:
        first, second = map(re.escape, self.lead)
        return regexp_replace(text, rf"({first})(?=\\*{second})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        first, second = map(re.escape, self.lead)
        return regexp_replace(text, rf"({first})\\(?=\\*{second})", "$1")

    def allows(self, state: Column, role: Column) -> Column:
        map_args = [
            arg
            for from_state, next_roles in self.transitions.items()
            for arg in (lit(from_state), lit(list(next_roles)))
        ]
        return coalesce(
            array_contains(try_element_at(create_map(*map_args), state), role),
            lit(False),
        )

    def segments(self, role: Column, text: Column) -> Column:
        """Render a turn as an array of (text, loss) structs."""
        header_prefix, header_suffix = self.header.split("{role}")
        include_in_loss = role.isin(*self.learned_roles)
        parts = [
            (
                concat(lit(header_prefix), url_encode(role), lit(header_suffix)),
                lit(False),
            ),
            (self.escape(text), include_in_loss),
            (lit(self.footer), include_in_loss & lit(self.learn_footer)),
        ]
        return array(
            *(
                struct(content.alias("text"), loss.alias("loss"))
                for content, loss in parts
            )
        )

    def parse(self, formatted_text: Column) -> Column:
        """Parse formatted text into an array of unescaped (role, text) structs."""
        header_prefix, header_suffix = map(re.escape, self.header.split("{role}"))
        turn_pattern = lit(
            f"(?s){header_prefix}(.*?){header_suffix}(.*?){re.escape(self.footer)}"
        )

        def decode_turn(role: Column, text: Column) -> Column:
            return struct(
                url_decode(role).alias("role"), self.unescape(text).alias("text")
            )

        return zip_with(
            regexp_extract_all(formatted_text, turn_pattern, 1),
            regexp_extract_all(formatted_text, turn_pattern, 2),
            decode_turn,
        )


CHATML = ChatTemplate(
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    lead="<|",
    transitions={
        START_STATE: ["system", "user"],
        "system": ["user"],
        "user": ["assistant"],
        "assistant": ["user", "tool"],
        "tool": ["tool", "assistant"],
    },
    final_states=["assistant"],
)


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Format (conv_id, turn, role, text) rows as (conv_id, position, role, in_order, segments).

    `position` is zero-based, and `in_order` indicates whether the role transition is valid. An out-of-order turn is
    still formatted, and the state machine continues from its role.

    A null text or role is treated as an empty string, and long texts are not truncated. Null turn numbers sort last.
    Ties, including duplicate rows, are all kept and ordered by role and text. Rows with a null conv_id form a single
    conversation. Extra columns are ignored, and empty input produces empty output.
    """
    return _format_turns_by_block(turns, template, block_turns).select(
        "block.conv_id", "position", "role", "in_order", "segments"
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = CHATML,
    block_turns: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Format turns and group them into training examples: (conv_id, position, is_whole, out_of_order, segments).

    A conversation whose turn numbers fall in one block of `block_turns` produces a single row with `is_whole` set. One
    that spans blocks or has more than `block_turns` rows is split into chunks of at most `block_turns` turns, ordered
    by the `position` of their first turn. `out_of_order` counts the invalid role transitions in each row. Nulls, ties
    and other edge cases are handled as in `format_turns`, and the text is still shuffled only once.
    """
    chunk_index = call_function("div", col("position"), lit(block_turns))
    sorted_turns = sort_array(collect_list(struct("position", "segments")))
    chunks = _format_turns_by_block(turns, template, block_turns).groupBy(
        "block", "is_whole", chunk_index
    )
    return chunks.agg(
        F.min("position").alias("position"),
        count_if(~col("in_order")).alias("out_of_order"),
        flatten(sorted_turns["segments"]).alias("segments"),
    ).select("block.conv_id", "position", "is_whole", "out_of_order", "segments")


def _format_turns_by_block(
    turns: DataFrame, template: ChatTemplate, block_turns: int
) -> DataFrame:
    """Return the formatted turns, partitioned by `block`."""
    block_number = coalesce(
        call_function("div", col("turn"), lit(block_turns)), lit(2**63 - 1)
    )
    keyed_turns = turns.select(
        struct("conv_id", block_number.alias("number")).alias("block"),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    block_window = Window.partitionBy("block").orderBy("turn", "role", "text")
    state = coalesce(lag("role").over(block_window), "state", lit(START_STATE))
    return keyed_turns.join(
        _compute_block_start_states(keyed_turns, block_turns), "block", "left"
    ).select(
        "block",
        isnull("earlier").alias("is_whole"),
        (zeroifnull("earlier") + row_number().over(block_window) - 1).alias("position"),
        "role",
        template.allows(state, col("role")).alias("in_order"),
        template.segments(col("role"), col("text")).alias("segments"),
    )


def _compute_block_start_states(keyed_turns: DataFrame, block_turns: int) -> DataFrame:
    """Return the starting `state` and the preceding turn count (`earlier`) for each block of a chunked conversation."""
    blocks = keyed_turns.groupBy("block").agg(
        count("*").alias("turns"), F.max(struct("turn", "role")).alias("last")
    )
    conv_window = Window.partitionBy("block.conv_id").orderBy("block.number")
    turn_offset = F.sum("turns").over(conv_window) - col("turns")
    is_chunked = (
        (turn_offset > 0)
        | F.lead("turns").over(conv_window).isNotNull()
        | (col("turns") > block_turns)
    )
    start_states = blocks.withColumns(
        {
            "state": lag("last.role").over(conv_window),
            "earlier": turn_offset,
            "has_parts": is_chunked,
        }
    )
    return start_states.where("has_parts").select("block", "state", "earlier")


def validate_conversations(
    formatted_turns: DataFrame, template: ChatTemplate = CHATML
) -> DataFrame:
    """Validate the output of `format_turns`, returning (conv_id, n_turns, first_fault, is_valid) per conversation.

    `first_fault` is the position of the first out-of-order turn. A valid conversation has no such turn and ends in one
    of the template's final states.
    """
    first_invalid_position = F.min(when(~col("in_order"), col("position")))
    is_complete = max_by("role", "position").isin(*template.final_states)
    return formatted_turns.groupBy("conv_id").agg(
        count("*").alias("n_turns"),
        first_invalid_position.alias("first_fault"),
        (first_invalid_position.isNull() & is_complete).alias("is_valid"),
    )
