"""Brings conversations of any known layout into one chat format.

A mapping is declared for the nested field paths that it reads. The hash of
those of its paths that a record has tells whether the mapping fits; other
fields of the record, such as an id, don't matter. The mapping turns the record
into canonical turns. Turns are written in a template whose control strings are
escaped inside texts, so the formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Mappings by the field paths that they read: a list of turns with its fields
#: for role and text, or the role of each turn in order and the fields that make
#: up its text. The first one that fits is taken, so those with more fields lead.
LAYOUTS = {
    "messages[].content,messages[].role": ("messages", "role", "content"),
    "conversations[].from,conversations[].value": ("conversations", "from", "value"),
    "input,instruction,output,system": (("system", "system"), ("user", "instruction", "input"), ("assistant", "output")),
    "input,instruction,output": (("user", "instruction", "input"), ("assistant", "output")),
    "instruction,output,system": (("system", "system"), ("user", "instruction"), ("assistant", "output")),
    "prompt,response,system": (("system", "system"), ("user", "prompt"), ("assistant", "response")),
    "answer,question,system": (("system", "system"), ("user", "question"), ("assistant", "answer")),
    "prompt,response": (("user", "prompt"), ("assistant", "response")),
    "instruction,output": (("user", "instruction"), ("assistant", "output")),
    "answer,question": (("user", "question"), ("assistant", "answer")),
}
#: Fields with lists of turns, and fields with a text.
LISTS = sorted({m[0] for m in LAYOUTS.values() if isinstance(m[0], str)})
TEXTS = sorted({path for m in LAYOUTS.values() if not isinstance(m[0], str) for turn in m for path in turn[1:]})
#: The JSON reader refuses strings beyond 20 million characters unless told otherwise.
WHOLE_TEXTS = {"maxStringLen": str((1 << 31) - 1)}
#: Names of roles in other layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}
START, END = "<|im_start|>", "<|im_end|>"
#: Strings that a tokenizer may read as control tokens, here or in other templates.
CONTROL = (START, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_TAILS = "|".join("".join("\\" + c if c in "|[]" else c for c in s[1:]) for s in CONTROL)
TURNS = "array<struct<role:string,text:string>>"


def escaped(text: Column) -> Column:
    r"""Puts a backslash after the first character of each control string, and
    one more where there are some already."""
    return F.regexp_replace(text, rf"([<\[])(\\*)({_TAILS})", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({_TAILS})", r"$1$2$3")


def parsed(record: Column) -> Column:
    """The fields of a JSON text that any mapping reads."""
    return F.from_json(record, ", ".join([f"`{c}` array<map<string,string>>" for c in LISTS] + [f"`{c}` string" for c in TEXTS]), WHOLE_TEXTS)


def field_paths(record: Column, fields: Column) -> Column:
    """The field paths of a JSON text and its parsed ``fields``, sorted: ``a[].b``
    for fields of the turns in a list. Null for anything but a JSON object."""
    under = lambda c: lambda key: F.concat(F.lit(f"{c}[]."), key)
    inner = [F.transform(F.flatten(F.transform(fields[c], F.map_keys)), under(c)) for c in LISTS]
    none = F.array().cast("array<string>")
    return F.array_sort(F.array_distinct(F.concat(F.json_object_keys(record), *[F.coalesce(i, none) for i in inner])))


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(paths, ","))


def canonical_turns(fields: Column, paths: Column) -> Column:
    name = lambda x: F.coalesce(F.try_element_at(F.create_map(*[F.lit(s) for pair in ROLES.items() for s in pair]), x), x)
    out = F.lit(None).cast(TURNS)
    for needed, mapping in reversed(LAYOUTS.items()):
        if isinstance(mapping[0], str):
            at, role, text = mapping
            turns = F.transform(fields[at], lambda x: F.struct(name(F.try_element_at(x, F.lit(role))).alias("role"), F.try_element_at(x, F.lit(text)).alias("text")))
        else:
            # A second field, such as the input of an instruction, follows after a blank line if it has a text.
            more = lambda c: F.when(fields[c] != "", fields[c])
            turns = F.array(*[F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", fields[first], *map(more, rest)).alias("text")) for role, first, *rest in mapping])
        own = needed.split(",")
        fits = fingerprint(F.array_intersect(paths, F.array(*map(F.lit, own)))) == fingerprint(F.array(*map(F.lit, own)))
        out = F.when(fits, turns).otherwise(out)
    return out


def format_chats(records: DataFrame) -> DataFrame:
    """Formats the JSON column ``record`` of each row.

    Returns the row's other columns, fingerprint, formatted and loss_spans
    (start and end of each assistant text in ``formatted``; code points, end
    exclusive). Null roles and texts count as empty, and texts may have any
    length. A record that no mapping fits, or that isn't a JSON object, has null
    for formatted and loss_spans. The fingerprint is the hash of all field paths,
    so that records of an unknown layout can be counted by it. Repeated records
    are formatted alike.
    """
    own = [records[c] for c in records.columns if c not in ("record", "fingerprint", "formatted", "loss_spans")]
    read = records.select(*own, F.col("record").alias("_record"), parsed(F.col("record")).alias("_fields"))
    read = read.withColumn("_paths", field_paths(F.col("_record"), F.col("_fields"))).withColumn("fingerprint", fingerprint(F.col("_paths")))
    blank = lambda c: F.coalesce(c, F.lit(""))
    # A line end closes the role, so it is written as %0A there.
    role = lambda t: escaped(F.replace(F.replace(blank(t["role"]), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))
    turns = F.transform(canonical_turns(F.col("_fields"), F.col("_paths")), lambda t: F.struct(
        F.concat(F.lit(START), role(t), F.lit("\n")).alias("head"), escaped(blank(t["text"])).alias("text"), (blank(t["role"]) == "assistant").alias("learn")))
    df = read.withColumn("_turns", turns)

    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + F.char_length(t["head"])
        end = start + F.char_length(t["text"])
        return F.struct((end + len(END) + 1).alias("at"), F.when(t["learn"], F.array_append(state["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(state["spans"]).alias("spans"))

    text = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], F.lit(END + "\n"))), "")
    return df.withColumns({"formatted": text, "loss_spans": F.aggregate("_turns", zero, add)["spans"]}).drop("_record", "_fields", "_paths", "_turns")


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text: role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    head = lambda t: F.substring_index(t, "\n", 1)
    role = lambda t: F.replace(F.replace(unescaped(F.substring(head(t), len(START) + 1, 1 << 30)), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
    return F.transform(turns, lambda t: F.struct(role(t).alias("role"), unescaped(F.substring(t, F.char_length(head(t)) + 2, F.lit(1 << 30))).alias("text")))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, in order."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), "")


def chat_digest(records: DataFrame) -> DataFrame:
    """Checksums of each formatted conversation, read back from its text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return format_chats(records).withColumns({"turns": read_back(F.col("formatted")), "learned": learned_text(F.col("formatted"), F.col("loss_spans"))}).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"), "fingerprint")
