"""Normalisation of free-text place descriptions into mart place names.

A feed place reads like ``12 km SSW of Anchor Point, Alaska``.  The mart keeps
``place_orig`` (the lower-cased region after the first comma) and ``place``,
which an ordered list of rules derives from it; the first rule that holds
decides.  Rules are regular expressions evaluated by the JVM regex engine.

The patterns below are written in the RE2 dialect the place rules were
designed in.  ``to_java`` maps RE2's ASCII-only classes onto Java syntax, so
``\\s`` stays ASCII white space without the vertical tab and ``\\b`` is an ASCII
word boundary (accented letters are not word characters); ``\\w`` is already
ASCII-only in Java.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS = " \\t\\n\\f\\r"
_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"


def to_java(pattern: str) -> str:
    """Rewrite an RE2 pattern's ``\\s`` and ``\\b`` for Java's engine."""
    out: list[str] = []
    in_class = False
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\" and i + 1 < len(pattern):
            nxt = pattern[i + 1]
            if nxt == "s":
                out.append(_WS if in_class else f"[{_WS}]")
            elif nxt == "b" and not in_class:
                out.append(_BOUNDARY)
            else:
                out.append(pattern[i:i + 2])
            i += 2
            continue
        if ch == "[" and not in_class:
            in_class = True
        elif ch == "]" and in_class:
            in_class = False
        out.append(ch)
        i += 1
    return "".join(out)


# Rule 1 (island): one or two words between "of " or "of the " and "island".
ISLAND_PATTERN = r"of (?:the )?(\w+ ?\w+) island"
# Rule 2 (direction): coast, bay and compass phrases, removed wherever they occur.
# Alternatives are tried in the order written, so "north" wins over "northern".
DIRECTION_PATTERN = (
    r"(off|near)?\s?(the)?\s?\b"
    r"(bay|coast|central|south|north|east|west|southeast|southwest|northwest|northeast|southeastern)"
    r"( coast)? of\s?\b"
    r"(south|north|west|east|southern|northern|western|eastern|central|southeastern)?\s?"
)
# Rule 2, corrected: both word lists longest word first, and the word after
# "of" removed only as a whole word followed by white space or the end.
DIRECTION_PATTERN_FIXED = (
    r"(off|near)?\s?(the)?\s?\b"
    r"(southeastern|southeast|southwest|northwest|northeast|central|coast|south|north|east|west|bay)"
    r"( coast)? of\s?\b"
    r"(?:(southeastern|southern|northern|western|eastern|central|south|north|west|east)(?=\s|$))?\s?"
)
# Rule 3 (sea): the word after "sea of".
SEA_PATTERN = r"sea of (\w+)"
# Rule 4 (region): applies when the text contains "region"; the shortest run
# of word, space and hyphen characters before "[ border] region".
REGION_MARKER = "region"
REGION_PATTERN = r"([\w\s-]+?)(?: border)?\sregion"
# Exact aliases, tried after the four rules.
ALIASES = {
    "1960 great chilean earthquake (valdivia earthquake)": "chile",
    "ca": "california",
}

# place_orig: the text after the first comma followed by one white-space
# character, to the end, provided that rest holds no line break.
SUFFIX_PATTERN = r",\s([^\n]*)$"


def _java(pattern: str) -> str:
    # RE2's "$" without multi-line mode is the end of the text; Java's "$"
    # also matches before a final line break, so use "\z".
    return to_java(pattern).replace("$", r"\z")


def extract_first(text: Column, pattern: str, group: int = 1) -> Column:
    """Group ``group`` of the leftmost match, or null when nothing matches."""
    java = _java(pattern)
    return F.when(text.rlike(java), F.regexp_extract(text, java, group))


def matches(text: Column, pattern: str) -> Column:
    return text.rlike(_java(pattern))


def strip_all(text: Column, pattern: str) -> Column:
    """Remove every non-overlapping match, scanning left to right."""
    return F.regexp_replace(text, _java(pattern), "")


def place_orig(place: Column) -> Column:
    """Lower-case the place; keep the part after the first qualifying comma."""
    lowered = F.lower(place)
    return F.when(~lowered.contains(","), lowered).otherwise(
        extract_first(lowered, SUFFIX_PATTERN))


def extract_first_once(text: Column, pattern: str, group: int = 1) -> Column:
    """As ``extract_first`` with one regex evaluation: the first of all
    matches (the leftmost), or null when there is none."""
    return F.get(F.regexp_extract_all(text, F.lit(_java(pattern)), F.lit(group)), 0)


@dataclass(frozen=True)
class PlaceRules:
    """An ordered rule list; ``direction`` is the one pattern that varies."""

    direction: str = DIRECTION_PATTERN

    def rule_results(self, orig: Column) -> dict[str, Column]:
        """Each rule's result, one regex evaluation per rule."""
        return {
            "_island": extract_first_once(orig, ISLAND_PATTERN),
            "_stripped": strip_all(orig, self.direction),
            "_sea": extract_first_once(orig, SEA_PATTERN),
            "_region_applies": orig.contains(REGION_MARKER),
            "_region": extract_first_once(orig, REGION_PATTERN),
        }

    def decide(self, orig: Column) -> dict[str, Column]:
        """``place`` and ``rule`` from the columns of ``rule_results``.

        A direction match always removes text (every match is non-empty), so
        the rule matched exactly when the stripped text differs.
        """
        island_hit = F.col("_island").isNotNull()
        direction_hit = F.col("_stripped") != orig
        sea_hit = F.col("_sea").isNotNull()
        region_hit = F.col("_region_applies")
        alias_hit = F.lit(False)
        for text in ALIASES:
            alias_hit = alias_hit | (orig == F.lit(text))
        rule = (F.when(island_hit, "island").when(direction_hit, "direction")
                .when(sea_hit, "sea").when(region_hit, "region")
                .when(alias_hit, "alias").otherwise("none"))
        place = (F.when(island_hit, F.col("_island")).when(direction_hit, F.col("_stripped"))
                 .when(sea_hit, F.col("_sea")).when(region_hit, F.col("_region")))
        for text, target in ALIASES.items():
            place = place.when(orig == F.lit(text), F.lit(target))
        return {"place": place.otherwise(orig), "rule": rule,
                "direction_matched": direction_hit}

    def annotate(self, df, orig_col: str = "place_orig"):
        """Add ``place`` and ``rule`` for ``orig_col``: the rules run in one
        projection, the decision in the next, so no regex runs twice."""
        orig = F.col(orig_col)
        step = df.withColumns(self.rule_results(orig))
        decided = self.decide(orig)
        return step.withColumns({"place": decided["place"], "rule": decided["rule"]}).drop(
            "_island", "_stripped", "_sea", "_region_applies", "_region")


DEFAULT_RULES = PlaceRules()
FIXED_RULES = PlaceRules(direction=DIRECTION_PATTERN_FIXED)
