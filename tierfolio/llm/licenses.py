"""Recognise licences sentence by sentence (German et al., 2010), with built-in functions."""

import re
from collections.abc import Callable, Mapping
from functools import reduce
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    coalesce,
    concat,
    create_map,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_instr,
    regexp_replace,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tierfolio.llm.license_rules import (
    CATEGORIES,
    CATEGORY_BY_LICENSE,
    LICENSE_KEYWORDS,
    GRANT_PATTERN,
    GRANTED_LICENSE_PATTERNS,
    ALL_RIGHTS_RESERVED,
    RULES,
    SENTENCE_PATTERNS,
)

UNKNOWN = "unknown"
# A sentence may wrap, so a line break ends it only if the next line has nothing but comment marks.
_SENTENCE_END = r"[.!?](?<!\bv\.|\binc\.|\bltd\.)\s|\n[ \t\r#*/;%-]*+\n"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Add `sentence_ids`, `licenses` and `category` to rows that have a `text`, with no shuffle.

    `sentence_ids` lists the text's legal sentences in order, each as a known identifier or
    `unknown`. `licenses` holds, sorted, those whose rule finds its sentences there in an unbroken
    run. `category` is that of the most restrictive one, where any granted licence outweighs "all
    rights reserved". It is `unknown` if there are legal sentences but no licence, and otherwise
    `none`.

    Whole texts are read, however long. A null or empty text has no sentence. Each row is judged
    alone, so repeated rows stay and an empty table stays empty. Other columns pass through, except
    that those with the three names are replaced.
    """
    lowered = lower("text")
    legal = F.filter(split(lowered, _SENTENCE_END), _has_license_keyword)
    identified = flatten(transform(transform(legal, _normalise), _identify_sentences))
    worth_reading = _evaluate_once(lowered, _has_license_keyword)
    nothing = array().cast("array<string>")
    has_sentences = size("sentence_ids") > 0
    return (
        docs.withColumn(
            "sentence_ids", when(worth_reading, identified).otherwise(nothing)
        )
        .withColumn(
            "licenses",
            when(has_sentences, _match_rules("sentence_ids")).otherwise(nothing),
        )
        .withColumn(
            "category",
            _strictest_category(
                "licenses", when(has_sentences, UNKNOWN).otherwise("none")
            ),
        )
    )


def _has_license_keyword(text: Column) -> Column:
    return reduce(
        lambda either, other: either | other,
        (text.contains(cue) for cue in LICENSE_KEYWORDS),
    )


def _normalise(sentence: Column) -> Column:
    spelt = replace(sentence, lit("licenc"), lit("licens"))
    return regexp_replace(concat(lit(" "), spelt, lit(" ")), "[^a-z0-9]+", " ")


def _identify_sentences(sentence: Column) -> Column:
    """The known sentences in it, in order. There are several where full stops are missing."""

    def hits(text: Column, patterns: Mapping[str, str]) -> Column:
        places = (
            struct(
                regexp_instr(text, lit(pattern)).alias("place"), lit(name).alias("name")
            )
            for name, pattern in patterns.items()
        )
        return F.filter(array(*places), lambda hit: hit["place"] > 0)

    def at_the_grant(hit: Column) -> Column:
        return hit.withField("place", regexp_instr(sentence, lit(GRANT_PATTERN)))

    clauses = array_join(regexp_extract_all(sentence, lit(GRANT_PATTERN)), "|")
    granted = transform(
        _evaluate_once(clauses, lambda text: hits(text, GRANTED_LICENSE_PATTERNS)),
        at_the_grant,
    )
    found = sort_array(concat(hits(sentence, SENTENCE_PATTERNS), granted))["name"]
    return _evaluate_once(
        found, lambda names: when(size(names) > 0, names).otherwise(lit([UNKNOWN]))
    )


def _evaluate_once(value: Column, compute: Callable[[Column], Column]) -> Column:
    """`compute(value)`, with `value` worked out once however often it is used."""
    return transform(array(value), compute)[0]


def _match_rules(sentence_ids: str) -> Column:
    """Rewrite each run of identifiers that a rule matches as "=licence", and collect those."""
    sequence = concat(lit(" "), array_join(sentence_ids, " "), lit(" "))
    for licence, rule in RULES:
        steps = (
            f"(?: {re.escape(step.rstrip('?'))}(?= ))" + "?" * step.endswith("?")
            for step in rule.split()
        )
        sequence = regexp_replace(sequence, "".join(steps), f" ={licence}")
    return sort_array(array_distinct(regexp_extract_all(sequence, lit(r"=(\S+)"))))


def _strictest_category(licenses: str, otherwise: Column) -> Column:
    levels = (
        (name, CATEGORIES.index(category))
        for name, category in CATEGORY_BY_LICENSE.items()
    )
    level_of = create_map(*map(lit, chain.from_iterable(levels)))
    granted = when(size(licenses) > 1, array_remove(licenses, ALL_RIGHTS_RESERVED))
    strictest = array_max(
        transform(coalesce(granted, licenses), lambda name: level_of[name])
    )
    return coalesce(get(lit(list(CATEGORIES)), strictest), otherwise)
