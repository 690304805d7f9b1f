"""Turn conversations into training examples, one per assistant reply.

Every reply becomes an example of its own: all turns before it are context,
and only the reply is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is written as OPEN role MIDDLE text CLOSE.  Marks inside texts and
# roles are escaped by ESCAPE, so that only the template writes them.
OPEN, MIDDLE, CLOSE = "<|turn|>", "<|text|>", "<|end|>"
MARK = "<|"
ESCAPE = "<\\|"

# Strings that other templates and tokenizers read as control tokens.  Escaped
# texts hold none of them; the part after the first character is kept apart.
CONTROL = ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<start_of_turn>", "<end_of_turn>")


def pattern_of(strings: tuple[str, ...], between: str) -> str:
    """Pattern of any of the strings, with ``between`` after its first character."""
    quoted = lambda s: "".join("\\" + c if not c.isalnum() and c != "_" else c for c in s)
    return "(" + "|".join(quoted(s[0]) for s in sorted({s[0] for s in strings})) + ")" + between + "(" + "|".join(
        quoted(s[1:]) for s in strings
    ) + ")"


def escaped(text: Column) -> Column:
    """Put a backslash inside control strings; one that stands there already is doubled."""
    return F.regexp_replace(text, pattern_of(CONTROL, r"(\\*)"), r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo :func:`escaped`: take one backslash out of every escaped control string."""
    return F.regexp_replace(text, pattern_of(CONTROL, r"\\(\\*)"), r"$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """Expand conversations into one example per assistant turn.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; turns are
    ordered by ``turn``, equal ones by role and text.  Returns ``conv_id``,
    ``example`` (from 0), ``formatted`` and ``trained``, the part of the
    formatted text under the loss mask as a struct of ``start`` and ``end`` in
    code points.

    Turns after the last reply form one more example without a trained part,
    and so does a conversation without any reply, so that no turn is lost.
    Null texts and roles are written as empty; repeated rows stay repeated.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.select(
        "conv_id", F.struct(
            F.col("turn").alias("turn"), role.alias("role"), text.alias("text"),
        ).alias("said"),
    )
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    heads = F.transform("said", lambda s: F.concat(F.lit(OPEN), escaped(s["role"]), F.lit(MIDDLE)))
    whole = whole.select("conv_id", "said", heads.alias("heads"), F.transform("said", lambda s: escaped(s["text"])).alias("texts"))
    replies = F.filter(F.sequence(F.lit(0), F.size("said") - 1), lambda i: (F.get("said", i)["role"] == "assistant") | (i == F.size("said") - 1))
    examples = whole.select("*", F.posexplode(replies).alias("example", "last"))
    before = F.array_join(F.transform(
        F.slice("heads", F.lit(1), F.col("last")), lambda head, i: F.concat(head, F.get("texts", i), F.lit(CLOSE))
    ), "")
    examples = examples.select(
        "conv_id", "example", F.concat(before, F.get("heads", F.col("last"))).alias("context"), F.get("texts", F.col("last")).alias("reply"),
        (F.get("said", F.col("last"))["role"] == "assistant").alias("trains"),
    )
    start = F.length("context")
    return examples.select(
        "conv_id", "example", F.concat("context", "reply", F.lit(CLOSE)).alias("formatted"),
        F.when(F.col("trains"), F.struct(start.alias("start"), (start + F.length("reply")).alias("end"))).alias("trained"),
    )


def read_turns(formatted: Column) -> Column:
    """Turns of a formatted example, as an array of structs ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, pattern_of((OPEN,), "").replace("(", "(?:")), lambda part: part != "")
    inner = lambda part: F.substring(part, F.lit(1), F.length(part) - len(CLOSE))
    middle = lambda part: F.instr(part, MIDDLE)
    return F.transform(parts, lambda part: F.struct(
        unescaped(F.substring(part, F.lit(1), middle(part) - 1)).alias("role"),
        unescaped(F.substring(inner(part), middle(part) + len(MIDDLE), F.length(part))).alias("text"),
    ))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """Read examples back: turns and trained text of every conversation.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break per turn), ``loss_chars``, ``loss_sha256`` (all trained texts in
    order) and ``formatted_chars`` over all examples.
    """
    trained = F.when(F.col("trained").isNotNull(), unescaped(F.substring(
        F.col("formatted"), F.col("trained.start") + 1, F.col("trained.end") - F.col("trained.start")
    ))).otherwise("")
    # The last example holds every turn.
    whole = F.max_by("formatted", "example")
    read = examples.select("conv_id", "example", "formatted", trained.alias("reply")).groupBy("conv_id").agg(
        read_turns(whole).alias("turns"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("example", "reply"))), lambda r: r["reply"]), "").alias("loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
