"""Chat formatting: conversations of typed parts as single training texts.

A turn's content is a list of parts: text, image, audio or document. Parts are flattened in
order into one body; everything but text becomes a placeholder, and its reference and the
number of tokens that it will expand to are recorded beside the text. Turns are framed by
control strings. The same strings inside texts are escaped with a backslash after their
first character, which :func:`unescape` takes out again, so a formatted text can be parsed.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldlens.llm.tables import let, text_of

PARTS_TYPE = (
    "array<struct<kind:string,text:string,uri:string,width:int,height:int,seconds:double,pages:int>>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings around turns, and how many tokens attachments expand to.

    ``reserved`` lists further strings that a tokenizer reads as control tokens; they are
    escaped in texts too. Control strings start with ``<`` or ``[`` and contain neither
    of these, nor a backslash, after that.
    """

    turn_open: str = "<|turn|>"
    body_open: str = "<|says|>"
    turn_close: str = "<|end|>"
    placeholder: str = "<|{kind}|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"
    image_patch: int = 14
    audio_tokens_per_second: float = 12.5
    document_tokens_per_page: int = 256

    def controls(self) -> list[str]:
        marks = [self.placeholder.format(kind=k) for k in ("image", "audio", "document")]
        return [self.turn_open, self.body_open, self.turn_close, *marks, *self.reserved]

    def _after_first(self) -> str:
        return "|".join(re.escape(c[1:]) for c in self.controls())


def escape(text: Column, template: ChatTemplate) -> Column:
    """Put one more backslash into every control string, escaped ones included."""
    return F.regexp_replace(text, rf"([<\[]\\*)(?={template._after_first()})", r"$1\\")


def unescape(text: Column, template: ChatTemplate) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={template._after_first()})", "$1")


def text_parts(text: Column) -> Column:
    """Content that is one text part."""
    nothing = {"uri": "string", "width": "int", "height": "int", "seconds": "double", "pages": "int"}
    fields = [F.lit("text").alias("kind"), text.alias("text")]
    fields += [F.lit(None).cast(kind).alias(name) for name, kind in nothing.items()]
    return F.array(F.struct(*fields))


def _is_attachment(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")).isin("image", "audio", "document")


def _body(parts: Column, template: ChatTemplate) -> Column:
    """Visit all parts in order: escaped text, and the placeholder of its kind for anything else.

    Neighbouring texts are joined before they are escaped, or a control string could be put
    together from several parts.
    """
    before, after = template.placeholder.split("{kind}")

    def visit(done: Column, part: Column) -> Column:
        mark = F.concat(done["body"], escape(done["text"], template), F.lit(before), part["kind"], F.lit(after))
        attached = F.struct(mark.alias("body"), F.lit("").alias("text"))
        text = F.struct(done["body"].alias("body"), F.concat(done["text"], F.coalesce(part["text"], F.lit(""))).alias("text"))
        return F.when(_is_attachment(part), attached).otherwise(text)

    nothing = F.struct(F.lit("").alias("body"), F.lit("").alias("text"))
    return F.aggregate(parts, nothing, visit, lambda done: F.concat(done["body"], escape(done["text"], template)))


def _expanded_tokens(part: Column, template: ChatTemplate) -> Column:
    patches = F.ceil(part["width"] / template.image_patch) * F.ceil(part["height"] / template.image_patch)
    count = (
        F.when(part["kind"] == "image", patches)
        .when(part["kind"] == "audio", F.ceil(part["seconds"] * template.audio_tokens_per_second))
        .otherwise(part["pages"].cast("long") * template.document_tokens_per_page)
    )
    return F.greatest(F.coalesce(count, F.lit(1)), F.lit(1)).cast("long")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
) -> DataFrame:
    """One row per conversation: ``conv_id, n_turns, formatted, loss_spans, attachments,
    expanded_tokens``.

    ``loss_spans`` holds ``(start, length)`` in code points of ``formatted`` for the body of
    every turn of the trained role. ``attachments`` holds kind, reference, turn (from 0) and
    expanded tokens in order of appearance.

    Turns are sorted by their number, null first, then by role and body, so repeated numbers
    have a fixed order; repeated rows are turns of their own. A null role is the empty role,
    null content is an empty body, and a part of unknown kind is read as text. An attachment
    without a size counts one token. Rows without a conversation id form one conversation.
    Other columns are ignored. A conversation is one output row, so it has to fit into memory.
    """
    content = F.coalesce(turns[parts], F.array().cast(PARTS_TYPE))
    rows = turns.select(
        turns[conversation].alias("conv"),
        turns[turn].alias("turn"),
        F.coalesce(turns[role].cast("string"), F.lit("")).alias("role"),
        _body(content, template).alias("body"),
        F.transform(
            F.filter(content, _is_attachment),
            lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _expanded_tokens(p, template).alias("tokens")),
        ).alias("attached"),
    )
    head = F.concat(F.lit(template.turn_open), escape(F.col("role"), template), F.lit(template.body_open))
    rows = rows.withColumn("head", head).withColumn(
        "size", F.length("head") + F.length("body") + len(template.turn_close)
    )
    order = Window.partitionBy("conv").orderBy("turn", "role", "body")
    rows = rows.withColumns(
        {
            "nth": F.row_number().over(order) - 1,
            "start": F.sum(F.col("size").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
            - F.col("size")
            + F.length("head"),
        }
    )
    grouped = rows.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("nth", "role", "head", "body", "start", "attached"))).alias("turns")
    )
    trained = F.filter("turns", lambda t: t["role"] == template.trained_role)
    attachments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.transform(
                t["attached"], lambda a: F.struct(t["nth"].alias("turn"), a["kind"].alias("kind"), a["uri"].alias("uri"), a["tokens"].alias("tokens"))
            ),
        )
    )
    return grouped.select(
        F.col("conv").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(
            F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(template.turn_close))), ""
        ).alias("formatted"),
        F.transform(
            trained, lambda t: F.struct(t["start"].alias("start"), F.length(t["body"]).cast("long").alias("length"))
        ).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("expanded_tokens"),
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation back into its turns: ``array<struct<role, text>>``."""
    framed = F.split(formatted, re.escape(template.turn_close))

    def parse(turn: Column) -> Column:
        return let(
            F.substring_index(turn, template.body_open, 1),
            lambda head: F.struct(
                unescape(head.substr(F.lit(len(template.turn_open) + 1), F.length(head)), template).alias("role"),
                unescape(
                    turn.substr(F.length(head) + len(template.body_open) + 1, F.length(turn)), template
                ).alias("text"),
            ),
        )

    return F.transform(F.filter(framed, lambda t: t != ""), parse)


def trained_text(formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, unescaped, with nothing in between."""
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescape(formatted.substr((s["start"] + 1).cast("int"), s["length"].cast("int")), template),
        ),
        "",
    )


def conversation_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """Format ``turns`` (conv_id, turn, role, text) and describe what the result reads back as.

    The digests let a consumer check a formatted corpus against its source: ``turns_sha256``
    covers role and text of every turn, each followed by a line feed, and ``loss_sha256`` the
    text under the loss mask.
    """
    rows = turns.select("conv_id", "turn", "role", text_parts(text_of(turns, "text")).alias("parts"))
    done = format_conversations(rows, template).withColumn(
        "trained", trained_text(F.col("formatted"), F.col("loss_spans"), template)
    )
    read = F.transform(
        read_turns(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    )
    return done.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(read, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"),
        "expanded_tokens",
    )
