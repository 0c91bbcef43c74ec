"""Document fingerprints: a hash tree over paragraphs and sections.

A text is cut after line breaks and sentence ends into paragraphs, which are
hashed.  Long paragraphs, as in lists or in scripts without spaces, are also cut
where the hash of the last few characters is a multiple of ``PIECE``, so what an
edit leaves alone is cut as before.  A section ends after a paragraph whose hash is a multiple of
``SECTION``, so an edit moves no boundary beyond its own section.  Sections are
hashed from their paragraphs and the root from the sections.  Equal roots mean
equal texts; otherwise, differing sections and paragraphs show where texts
differ.

A fingerprint is a string, ``root;section:paragraph,paragraph;section:...``,
made and compared by SQL expressions.  The root comes from whole hashes; those of
sections and paragraphs are stored by their first ``KEPT`` digits, enough to tell the
parts of two texts apart, so a fingerprint is usually under a quarter as long as its text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTION = 8
#: Paragraphs of more characters are cut into pieces of about PIECE and at most LONGEST characters.
LONG = 200
PIECE = 64
LONGEST = 512
#: Digits kept of the hash of a section or paragraph.
KEPT = 7
#: Most places in a text follow neither a line break nor a space, which one look tells.
PARAGRAPH_END = r"(?<=[\n ])(?:(?<=\n)|(?<=[.!?…。！？] ))"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _pieces(paragraph: Column) -> Column:
    """A long paragraph cut at places that its characters choose."""

    def cut(characters: Column) -> Column:
        size = F.size(characters)
        chosen = F.filter(
            F.sequence(F.lit(4), size),
            lambda end: (end == size)
            | (F.pmod(F.xxhash64(*(characters[end - k] for k in range(4, 0, -1))), F.lit(PIECE)) == 0),
        )

        def between(ends: Column) -> Column:
            def part(end: Column, k: Column) -> Column:
                start = F.when(k == 0, 0).otherwise(F.get(ends, k - 1))
                return F.transform(
                    F.sequence(start, end - 1, F.lit(LONGEST)),
                    lambda at: F.array_join(F.slice(characters, at + 1, F.least(F.lit(LONGEST), end - at)), ""),
                )

            return F.flatten(F.transform(ends, part))

        return _let(chosen, between)

    return _let(F.split(paragraph, ""), cut)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; null counts as empty.

    An empty text is one empty paragraph.  Repeated texts have equal fingerprints, and
    nothing else of a row counts.
    """

    def paragraph(x: Column) -> Column:
        end = lambda h: F.when(F.pmod(h, F.lit(SECTION)) == 0, ";").otherwise(",")
        return _let(F.xxhash64(x), lambda h: F.concat(F.hex(h), end(h)))

    paragraphs = F.flatten(
        F.transform(
            F.split(F.coalesce(text.cast("string"), F.lit("")), PARAGRAPH_END),
            lambda x: F.when(F.length(x) > LONG, _pieces(x)).otherwise(F.array(x)),
        )
    )
    hashed = F.array_join(F.transform(paragraphs, paragraph), "")
    nodes = F.transform(
        F.split(F.regexp_replace(hashed, "[,;]$", ""), ";"),
        lambda s: F.struct(
            F.md5(s).alias("hash"),
            F.regexp_replace(s, f"([0-9A-F]{{{KEPT}}})[0-9A-F]+", "$1").alias("paragraphs"),
        ),
    )
    section = lambda node: F.concat(F.substring(node["hash"], 1, KEPT), F.lit(":"), node["paragraphs"])
    return _let(
        nodes,
        lambda tree: F.concat(
            F.md5(F.array_join(tree["hash"], "")), F.lit(";"), F.array_join(F.transform(tree, section), ";")
        ),
    )


def root(print_: Column) -> Column:
    return F.substring(print_, 1, 32)


def sections(print_: Column) -> Column:
    """The sections of a fingerprint: hash, colon, paragraph hashes."""
    return F.slice(F.split(print_, ";"), 2, 1 << 30)


def changed_sections(old: Column, new: Column) -> Column:
    """Numbers, from 0, of the new text's sections that the old text doesn't have."""
    return _let(
        F.array(sections(old), sections(new)),
        lambda both: F.filter(
            F.transform(
                both[1], lambda s, k: F.when(~F.array_contains(both[0], s), k)
            ),
            lambda k: k.isNotNull(),
        ),
    )


def likeness(one: Column, other: Column) -> Column:
    """Share of distinct paragraphs that two fingerprints have in common, from 0 to 1.

    1 for equal roots; null if either fingerprint is null.
    """
    # The root and the first section's hash are left out by length, the other sections' hashes as separators.
    paragraphs = lambda p: F.array_distinct(F.split(F.substring(p, 35 + KEPT, 1 << 30), ";[^:]*:|,"))
    shared = _let(
        F.array(paragraphs(one), paragraphs(other)),
        lambda both: 2.0 * F.size(F.array_intersect(both[0], both[1])) / (F.size(both[0]) + F.size(both[1])),
    )
    return F.when(root(one) == root(other), F.lit(1.0)).when(one.isNotNull() & other.isNotNull(), shared)
