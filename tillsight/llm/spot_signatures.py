"""Document fingerprints from the words that follow common ones.

Frequent function words are spread through running text but rare in menus and
boilerplate. Each one, with the next content words after it, is a spot; the set
of a text's spots is its fingerprint. Where function words are missing, as in
tables, lists and other languages, every word starts a spot. Two sets are
compared only if their lengths allow a likeness.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillsight.llm.common import MARK
from tillsight.llm.licenses import as_words

#: Function words of English, German, French and Spanish that start a spot.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was were with "
    "als auf das dem den der des die ein eine für ist mit nicht sich und von zu "
    "au avec dans de du est et la le les par pas pour que qui sur un une "
    "con del el en es las los no para por se su y"
).split()

#: So many words in a row without an anchor all start spots.
LONG_GAP = 8

#: Lengths grow by this factor from one partition to the next.
LEAST_LIKENESS = 0.1
STEP = math.log(1 / LEAST_LIKENESS)


def spots(text: Column) -> Column:
    """The sorted distinct hashes of a text's spots, array<int>.

    A spot is an anchor and the two content words after it, with anchors in
    between left out. The start of a text counts as an anchor. Of ``LONG_GAP``
    or more words without an anchor, and of a text without any, each three in a
    row are a spot, too, so that no part of a text goes without. A text too short
    for any spot, a null one among them, has a single one made of all its words.
    """
    words = F.concat(F.lit(" ^"), as_words(text))
    marked = F.regexp_replace(words, f"(?<= )(?:\\^|(?:{'|'.join(ANCHORS)})(?= ))", f"{MARK}$0")
    skipped = f"(?: {MARK}[^ ]+)*+"
    chains = F.regexp_extract_all(marked, F.lit(f"{MARK}(?=([^ ]+{skipped} [^ {MARK}]+{skipped} [^ {MARK}]+))"), F.lit(1))
    chains = F.regexp_replace(F.array_join(chains, "\n"), f" {MARK}[^ \n]+", "")
    gap = f"(?: [^ {MARK}]+){{{LONG_GAP},}}+|(?<=\\^)(?: [^ {MARK}]+){{3,}}+(?= $)"
    gaps = F.array_join(F.regexp_extract_all(marked, F.lit(gap), F.lit(0)), "\n")
    triples = F.array_join(F.regexp_extract_all(gaps, F.lit(" (?=([^ \n]+ [^ \n]+ [^ \n]+))"), F.lit(1)), "\n")
    chains = F.concat_ws("\n", F.nullif(chains, F.lit("")), F.nullif(triples, F.lit("")))
    found = F.split(F.coalesce(F.nullif(chains, F.lit("")), words), "\n")
    return F.sort_array(F.array_distinct(F.transform(found, lambda spot: F.hash(spot))))


def fingerprint(found: Column) -> Column:
    """Spots as a string of eight hexadecimal digits each; equal texts have equal ones."""
    return F.array_join(F.transform(found, lambda spot: F.right(F.lpad(F.hex(spot), 16, "0"), F.lit(8))), "")


def length_partition(found: Column) -> Column:
    return F.floor(F.log(F.size(found)) / STEP)


def likeness(left: Column, right: Column) -> Column:
    """Jaccard similarity of two sets of spots; 0 where their lengths keep it under ``LEAST_LIKENESS``.

    Such sets lie two partitions apart or fail the exact bound on lengths, and
    are not compared at all. Spots of a missing document are null and like none.
    """
    near = F.abs(length_partition(left) - length_partition(right)) <= 1
    possible = F.least(F.size(left), F.size(right)) >= LEAST_LIKENESS * F.greatest(F.size(left), F.size(right))
    common = F.size(F.array_intersect(left, right))
    return F.when(near & possible, common / (F.size(left) + F.size(right) - common)).otherwise(0.0)
