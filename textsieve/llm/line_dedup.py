"""Remove lines that repeat earlier ones, exactly or but for a few edits.

Of equal lines the first stays (by document id, then line number); a line also
goes if an earlier line is at most ``max_edits`` character edits away, or if
few words were changed, added or left out: one for every ``WORDS_PER_CHANGE``
words of the shorter line, up to ``MOST_CHANGES``.

Near lines are found by keys that they must share.  Few words may differ, so the
rarest words of one line are among those of the other; short lines are also cut
into one segment of characters more than edits are allowed, of which one stays
whole.  Word counts and bit sketches settle most pairs inside the join, and the
rest is verified with a banded bit-parallel edit distance, over characters or
over words.  Everything runs in Spark's own functions, and equal lines are one
before they meet others.

Defined results: NULL and empty texts keep what they have; blank lines stay;
lines under ``min_chars`` characters are only compared exactly; rows that share
an id count as one place, so neither loses a line to the other at the same line
number; documents without an id come last.  A document of which nothing but
blank lines is left goes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textsieve.llm.columns import numbered
from textsieve.storage import materialize

MAX_EDITS = 1
MIN_CHARS = 20
WORDS_PER_CHANGE = 15
MOST_CHANGES = 14  # the band's 2 * 14 + 1 bits fit an int
BLANKS = r"\s+"
PLACE = "decimal(38,0)"
BUCKETS = 2**16
COUNTED_LINES = 2**15
RARE_LINES = 1000  # a word in more lines than this is a key only together with another
CROWD = 50
LONG_WORD = r"(?<!\S)\S{8,}"
SHORT = 2**62  # puts a word behind all long ones


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def common_prefix(a: Column, b: Column) -> Column:
    """Number of leading characters that two strings share, by halving steps."""
    room = F.least(F.char_length(a), F.char_length(b))
    steps = F.sequence(F.ceil(F.log2(room + 1)).cast("int"), F.lit(0), F.lit(-1))

    def longer(shared: Column, step: Column) -> Column:
        width = F.pow(F.lit(2), step).cast("int")
        same = F.substring(a, shared + 1, width) == F.substring(b, shared + 1, width)
        return F.when((shared + width <= room) & same, shared + width).otherwise(shared)

    return F.reduce(steps, F.lit(0), longer)


def banded_distance(left: Column, right: Column, limit: int) -> Column:
    """Edit distance of two arrays, right up to ``limit`` and larger beyond it.
    ``left`` has more than ``limit`` elements, ``right`` has any.

    Only the ``2 * limit + 1`` diagonals around the main one matter.  Their
    vertical differences are two bit sets (``up``, ``down``) that move one row
    per element of ``right`` and are updated with a handful of bit operations."""
    width = 2 * limit + 1
    mask, top = (1 << width) - 1, 1 << (width - 1)
    rows, columns = F.size(left), F.size(right)
    bits = lambda flag, value: F.when(flag, F.lit(value)).otherwise(F.lit(0))

    def column(state: Column, j: Column) -> Column:
        """Column ``j`` (from 0) of the table."""
        letter = F.get(right, j)
        equal = F.lit(0)
        for bit in range(width):
            equal = equal + bits(F.coalesce(F.get(left, j - limit + bit) == letter, F.lit(False)), 1 << bit)
        up, down = state["up"], state["down"]

        def diagonal(match: Column) -> Column:
            carried = (match.bitwiseAND(up) + up).bitwiseXOR(up)
            return carried.bitwiseOR(match).bitwiseOR(down).bitwiseAND(F.lit(mask))

        def update(same: Column) -> Column:
            rise = down.bitwiseOR(F.bitwise_not(same.bitwiseOR(up)).bitwiseAND(F.lit(mask)))
            fall = same.bitwiseAND(up)
            shifted = F.shiftright(same, 1)
            # While the band's lowest row is inside the table it runs along the
            # diagonal; then the last row is followed to the right.
            last = F.pow(F.lit(2), F.greatest(F.lit(width - 2) - (j - rows + limit), F.lit(0))).cast("int")
            inside = j < rows - limit
            along = bits(same.bitwiseAND(F.lit(top)) == 0, 1)
            across = bits(rise.bitwiseAND(last) != 0, 1) - bits(fall.bitwiseAND(last) != 0, 1)
            return F.struct(
                fall.bitwiseOR(F.bitwise_not(shifted.bitwiseOR(rise)).bitwiseAND(F.lit(mask))).alias("up"),
                shifted.bitwiseAND(rise).alias("down"),
                (state["distance"] + F.when(inside, along).otherwise(across)).alias("distance"))

        return let(let(equal, diagonal), update)

    start = F.struct(F.lit(mask & ~((1 << limit) - 1)).alias("up"), F.lit(0).alias("down"),
                     F.lit(limit).alias("distance"))
    walked = F.reduce(F.sequence(F.lit(0), columns - 1), start, column)["distance"]
    return F.when(F.abs(rows - columns) > limit, F.lit(limit + 1)).otherwise(walked)


def edit_distance(a: Column, b: Column, limit: int) -> Column:
    """``banded_distance`` of the characters of two strings of any length."""
    walked = let(F.split(a, ""), lambda left: let(F.split(b, ""), lambda right: banded_distance(left, right, limit)))
    short = (F.char_length(a) <= limit) | (F.char_length(b) == 0)
    return F.when(F.abs(F.char_length(a) - F.char_length(b)) > limit, F.lit(limit + 1)).when(
        short, F.levenshtein(a, b)).otherwise(walked)


def within_edits(a: Column, b: Column, limit: int) -> Column:
    """Whether two strings are at most ``limit`` edits apart.  What they share
    at both ends is set aside; one edit leaves at most one character."""
    def middle(prefix: Column) -> Column:
        rest_a, rest_b = F.substring(a, prefix + 1, F.char_length(a)), F.substring(b, prefix + 1, F.char_length(b))

        def compare(suffix: Column) -> Column:
            inner_a = F.substring(rest_a, F.lit(1), F.char_length(rest_a) - suffix)
            inner_b = F.substring(rest_b, F.lit(1), F.char_length(rest_b) - suffix)
            near = edit_distance(inner_a, inner_b, limit) <= limit
            if limit == 1:
                return F.when(F.greatest(F.char_length(inner_a), F.char_length(inner_b)) > 1, False).otherwise(near)
            return near

        return let(common_prefix(F.reverse(rest_a), F.reverse(rest_b)), compare)

    return F.when(F.abs(F.char_length(a) - F.char_length(b)) > limit, False).otherwise(let(common_prefix(a, b), middle))


def allowed_changes(words: Column) -> Column:
    """How many words may differ in a line of so many."""
    return F.least(F.floor(words / WORDS_PER_CHANGE), F.lit(MOST_CHANGES)).cast("int")


def within_changes(a: Column, b: Column) -> Column:
    """Whether two lines differ by no more words than allowed."""
    def compare(left: Column, right: Column) -> Column:
        allowed = allowed_changes(F.least(F.size(left), F.size(right)))
        # A change takes away one word at most: most other lines go here.
        hopeless = ((allowed < 1) | (F.size(F.array_except(left, right)) > allowed)
                    | (F.size(F.array_except(right, left)) > allowed))
        few = banded_distance(left, right, 3) <= F.least(allowed, F.lit(3))  # a narrow band finds most
        return F.when(hopeless, False).when(few, True).when(allowed <= 3, False).otherwise(
            banded_distance(left, right, MOST_CHANGES) <= allowed)

    return let(F.split(a, BLANKS), lambda left: let(F.split(b, BLANKS), lambda right: compare(left, right)))


def word_levels(lines: DataFrame) -> tuple[bytes, int]:
    """How common words are: a level for each of ``BUCKETS`` hash values, one
    more where they are twice as frequent, and the highest level that counts as
    rare.  Counted on at most ``COUNTED_LINES`` lines or so: levels decide how
    fast near lines are found, never which."""
    part = min(1.0, COUNTED_LINES / max(1, lines.count()))
    counted = lines.filter(F.pmod(F.xxhash64("line_id"), F.lit(2**20)) < F.lit(int(part * 2**20)))
    found = (counted.select(F.explode(F.split("line", BLANKS)).alias("word"))
             .groupBy((F.xxhash64("word").bitwiseAND(F.lit(BUCKETS - 1))).alias("bucket"))
             .agg(F.count(F.lit(1)).alias("n")).toArrow())
    levels = bytearray([1]) * BUCKETS
    for bucket, n in zip(found["bucket"].to_pylist(), found["n"].to_pylist()):
        levels[bucket] = 1 + n.bit_length()
    return bytes(levels), 1 + int(RARE_LINES * part).bit_length()


def word_keys(ranked: Column, changes: Column, rarest_common: Column) -> Column:
    """What two lines with so many ``changes`` share at least one of.

    Of the words of a line, in one order for all, no more than ``changes`` are missing
    in the other, so the first word that both have is among the first
    ``changes + 1`` of each, and the second one among the first ``changes + 2``.
    A rare word is a key by itself, a common one only with a later word."""
    first = F.slice(ranked, F.lit(1), changes + 2)

    def keys(word: Column, i: Column) -> Column:
        later = F.slice(first, i + 2, changes + 2)
        return F.when(common(word), F.transform(later, lambda other: F.xxhash64(word, other))).otherwise(F.array(word))

    common = lambda word: word.bitwiseAND(F.lit(SHORT - 1)) >= rarest_common
    none = F.array().cast("array<bigint>")
    # So few different words may have only one in common.
    alone = F.when(F.size(ranked) <= changes + 1, F.filter(ranked, common)).otherwise(none)
    return F.concat(F.flatten(F.transform(F.slice(first, F.lit(1), changes + 1), keys)), alone)


def character_keys(line: Column, max_edits: int, min_chars: int) -> Column:
    """Hashes of the segments of a line, and of those of lines that are up to
    ``max_edits`` characters shorter, where they can lie in this one.  Every
    line has one segment more than edits are allowed, so one stays whole."""
    found, parts = [], max_edits + 1
    for shorter in range(max_edits + 1):
        length = F.char_length(line) - shorter
        base = F.floor(length / parts).cast("int")
        longer_from = parts - length % parts  # the last segments take the characters left over
        for segment in range(max_edits + 1):
            # Edits before the segment move it by no more than their number,
            # and so do those after it, seen from the lines' ends.
            low = max(-segment, shorter - (max_edits - segment))
            high = min(segment, shorter + (max_edits - segment))
            start = segment * base + F.greatest(F.lit(0), segment - longer_from)
            width = base + F.when(longer_from <= segment, 1).otherwise(0)
            found += [F.when(length >= min_chars, F.xxhash64(length, F.lit(segment), F.substring(line, start + shift + 1, width)))
                      for shift in range(low, high + 1)]
    return F.array_distinct(F.array(*found))


def line_keys(lines: DataFrame, max_edits: int, min_chars: int) -> DataFrame:
    """The keys of all lines of ``min_chars`` characters or more: two near lines
    share one.  With each come the line's place ``at``, its number of words
    ``n`` and its ``bits``: every different long word flips one of 64.

    Words are ordered long ones first, then rarest first, so most lines need
    only their long words."""
    lines = lines.filter(F.char_length("line") >= min_chars)
    levels, rare = word_levels(lines)

    def rank(hashed: Column) -> Column:
        bucket = hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")
        level = F.ascii(F.substring(F.lit(levels), bucket + 1, F.lit(1))).cast("long")
        return F.shiftleft(level, 56).bitwiseOR(F.shiftrightunsigned(hashed, 8))

    flip = lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("long"), word.bitwiseAND(F.lit(63)).cast("int")))
    hashed = lambda words: F.transform(words, lambda word: F.xxhash64(word))
    split = lines.select("line_id", F.col("first").cast("double").alias("at"), "line", F.split("line", BLANKS).alias("words"),
                         F.array_distinct(F.regexp_extract_all("line", F.lit(LONG_WORD), F.lit(0))).alias("long"))
    sized = split.select("*", F.size("words").alias("n"), hashed("long").alias("hashes"))
    changes = allowed_changes(F.col("n"))
    short = F.transform(hashed(F.array_except("words", "long")), lambda word: rank(word).bitwiseOR(F.lit(SHORT)))
    long = F.transform("hashes", rank)
    ranked = sized.select("line_id", "at", "line", "n", "hashes", F.when(changes > 0, F.sort_array(
        F.when(F.size("hashes") >= changes + 2, long).otherwise(F.concat(long, short)))).alias("ranked"))
    by_words = F.when(changes > 0, word_keys(F.col("ranked"), changes, F.lit((rare + 1) << 56)))
    by_characters = F.when(~found_by_words(F.col("n"), max_edits), character_keys(F.col("line"), max_edits, min_chars))
    none = F.array().cast("array<bigint>")
    keys = F.concat(F.coalesce(by_words, none), F.coalesce(by_characters, none))
    return (ranked.select("line_id", "at", "n", F.reduce("hashes", F.lit(0).cast("long"), flip).alias("bits"),
                          F.explode_outer(keys).alias("key")).filter(F.col("key").isNotNull()))


def may_be_near(a: str, b: str, max_edits: int) -> Column:
    """Whether the word counts and bits of two lines allow them to be near: a
    changed word flips two bits at most, an edited character four."""
    changes = allowed_changes(F.least(f"{a}.n", f"{b}.n"))
    flipped = F.bit_count(F.col(f"{a}.bits").bitwiseXOR(F.col(f"{b}.bits")))
    return ((flipped <= 2 * F.greatest(changes, F.lit(2 * max_edits)))
            & (F.abs(F.col(f"{a}.n") - F.col(f"{b}.n")) <= F.greatest(changes, F.lit(max_edits))))


def found_by_words(words: Column, max_edits: int) -> Column:
    """Whether lines of so many words or more that are ``max_edits`` characters
    apart are near by their words as well: an edit changes two words at most."""
    return F.lit(2 * max_edits <= MOST_CHANGES) & (words >= 2 * max_edits * WORDS_PER_CHANGE + max_edits)


def verified(candidates: DataFrame, lines: DataFrame, max_edits: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` of ``line_id`` that are near, as
    ``earlier`` and ``later``."""
    text = lambda side: lines.select(F.col("line_id").alias(side), F.col("first").alias(f"first_{side}"),
                                     F.col("line").alias(f"line_{side}"))
    pairs = candidates.join(text("a"), "a").join(text("b"), "b")
    line_a, line_b = F.col("line_a"), F.col("line_b")
    long = found_by_words(F.size(F.split(line_a, BLANKS)), max_edits)
    pairs = pairs.filter(F.when(within_changes(line_a, line_b), True).when(long, False).otherwise(
        within_edits(line_a, line_b, max_edits)))
    a_first = F.col("first_a") < F.col("first_b")
    return pairs.select(F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("earlier"),
                        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("later"))


def like_first(lines: DataFrame, keys: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """``line_id`` of lines near the first one that has a common key of theirs.
    Most of a large family of near lines is found so, without its pairs."""
    heads = (keys.groupBy("key").agg(F.min_by("line_id", "at").alias("head"), F.count(F.lit(1)).alias("lines"))
             .filter(F.col("lines") > CROWD).select("key", "head"))
    pairs = keys.join(heads, "key").filter("line_id <> head").select(F.col("head").alias("a"), F.col("line_id").alias("b"))
    pairs = materialize(pairs.distinct(), "first-pairs")
    return verified(pairs, lines, max_edits).select(F.col("later").alias("line_id")).distinct()


def near_pairs(lines: DataFrame, keys: DataFrame, settled: DataFrame | None = None, max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs (``earlier``, ``later``) of near lines, but for those of two
    ``settled`` ones."""
    if settled is None:
        keys = keys.withColumn("settled", F.lit(False))
    else:
        keys = (keys.join(settled.select("line_id", F.lit(True).alias("found")), "line_id", "left")
                .withColumn("settled", F.col("found").isNotNull()).drop("found"))
    once = F.col("y.settled") | (F.col("x.line_id") < F.col("y.line_id"))
    candidates = (keys.filter(~F.col("settled")).alias("x").join(keys.alias("y"), F.col("x.key") == F.col("y.key"))
                  .filter(once & may_be_near("x", "y", max_edits))
                  .select(F.col("x.line_id").alias("a"), F.col("y.line_id").alias("b")).distinct())
    return verified(materialize(candidates, "near-lines"), lines, max_edits)


def near_lines(lines: DataFrame, max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Pairs (``earlier``, ``later``) of the ``line_id`` values of ``lines``
    (``line_id``, ``first``, ``line``; distinct) that are near, by character
    edits or by changed words."""
    return near_pairs(lines, materialize(line_keys(lines, max_edits, min_chars), "line-keys"), max_edits=max_edits)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   max_edits: int = MAX_EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """``id``, ``text_hash`` and the numbers (from 0) of the ``repeated``
    lines, for each document that has any."""
    text_hash = F.xxhash64(text_col)
    rank = F.coalesce(F.col(id_col).cast("decimal(20,0)"), F.lit(str(2**63)).cast("decimal(20,0)") + F.abs(text_hash % 2**62))
    split = docs.select(F.col(id_col).alias("id"), text_hash.alias("text_hash"), rank.alias("rank"),
                        F.posexplode(F.split(text_col, "\n")).alias("number", "line"))
    split = split.filter(F.trim("line") != "").select(
        "id", "text_hash", "number", "line",
        (F.col("rank").cast(PLACE) * F.lit(2**32) + F.col("number")).cast(PLACE).alias("place"))
    lines = materialize(split.groupBy("line").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
                        .select(F.xxhash64("line").alias("line_id"), "first", "line", "n"), "lines")
    keys = materialize(line_keys(lines, max_edits, min_chars), "line-keys")
    settled = materialize(like_first(lines, keys, max_edits), "like-first")
    late = near_pairs(lines, keys, settled, max_edits).select(F.col("later").alias("line_id"))
    late = late.union(settled.select("line_id")).distinct()
    late = materialize(late.withColumn("late", F.lit(True)), "late-lines")
    # Only lines that occur again or are near an earlier one have anything to lose.
    losing = lines.join(late, "line_id", "left").filter("n > 1 or late").select("line_id", "first", "late")
    placed = split.select("id", "text_hash", "number", "place", F.xxhash64("line").alias("line_id"))
    return (placed.join(losing, "line_id").filter((F.col("place") != F.col("first")) | F.col("late"))
            .groupBy("id", "text_hash").agg(F.sort_array(F.collect_set("number")).alias("repeated")))


def with_repeated_lines(docs: DataFrame, id_col: str, text_col: str, **options) -> DataFrame:
    """``docs`` plus ``_repeated``, the numbers of its repeated lines or NULL."""
    found = repeated_lines(docs, id_col, text_col, **options).select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_text_hash"), F.col("repeated").alias("_repeated"))
    same = F.col(id_col).eqNullSafe(F.col("_id")) & (F.xxhash64(text_col) == F.col("_text_hash"))
    return docs.join(found, same, "left").drop("_id", "_text_hash")


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without repeated lines, and without the documents that have
    nothing else."""
    names = docs.columns
    docs, name = numbered(docs)
    id_col, text_col = name(id_col), name(text_col)
    lines = F.split(text_col, "\n")
    numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
    kept = F.array_join(F.transform(numbers, lambda i: F.get(lines, i)), "\n")
    marked = with_repeated_lines(docs, id_col, text_col, **options)
    text = F.when(F.col("_repeated").isNull(), F.col(text_col)).otherwise(kept)
    cut = marked.select(*[text.alias(c) if c == text_col else F.col(c) for c in docs.columns], "_repeated")
    left = cut.filter(F.col("_repeated").isNull() | (F.trim(F.translate(text_col, "\n\r\t", "   ")) != ""))
    return left.drop("_repeated").toDF(*names)
