"""Exact and near-duplicate line removal across a corpus, using only Spark SQL functions.

Each line is normalized to its lowercased alphanumeric words, joined by single spaces (the ``form``
column). Lines with the same normalized text are exact duplicates. Each distinct normalized line
gets a 64-bit SimHash (Charikar, 2002) of its word set, which is split into blocks. Fingerprints
within a small Hamming distance must match on most blocks (Manku et al., 2007), so every combination
of that many blocks is used as a blocking key.

Changing one word can flip many SimHash bits, so lines are also bucketed by MinHash *bands*. A band
combines one MinHash (Broder, 1997) of the character n-grams in each third of a line with the
approximate gaps between those three n-grams. Near duplicates match on some band, while lines that
share only a prefix, a suffix or a few common words do not. Candidate pairs from either method are
linked if their edit similarity meets the threshold.
"""

from functools import partial, reduce
from itertools import combinations, pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raidmeter.llm.corpus import documents, join_annotations, let
from raidmeter.llm.linking import Metric, linked_groups
from raidmeter.llm.staging import stage, staged

_LINES = r"split(text, '\n')"
_WORD = r"[\p{L}\p{N}\p{M}]++"
_WORD_OF_LETTERS = r"[\p{L}\p{M}]++"
_LANES = f"{0x0001_0001_0001_0001}L"
_LANDMARK_CHARS = 16
_LEAST_GRAM_CHARS, _MOST_GRAM_CHARS = 2, 7
_BANDS_PER_PASS = 16

# Each line yields three or six n-gram aggregation groups, and a task slows down beyond 65,536.
_FORMS_PER_TASK = 16_000

# Bit layout of an n-gram's rank, from high to low: a bin and a sampling value (both from the hash
# of its prefix), a hash of the whole n-gram, and its position in the normalized line.
_BIN_BITS = 4
_LOT_BITS = 12
_GRAM_BITS = 24
_PLACE_BITS = 24
_N_BINS = 1 << _BIN_BITS


def remove_repeated_lines(
    docs: DataFrame,
    min_similarity: float = 0.9,
    max_distance: int = 2,
    n_blocks: int = 4,
    ignore_numbers: bool = False,
    n_bands: int = 48,
) -> DataFrame:
    """Deduplicate lines, keeping the first of each connected group by ``doc_id`` and line number.

    Two normalized lines are compared if their SimHashes match on all but ``max_distance`` of
    ``n_blocks`` blocks (always true within that Hamming distance), or if they share one of
    ``n_bands`` MinHash bands. They are linked if ``1 - edit distance / longer length`` is at least
    ``min_similarity``. Every link is verified, but false negatives are possible, mostly for pairs
    near the threshold with typos throughout; add bands to catch those or when lowering the
    threshold. ``ignore_numbers`` treats digits as punctuation, so templated lines that differ only
    in dates or counters become exact duplicates. The matching blocks should total more bits than
    log2 of the distinct line count; add blocks for a larger corpus.

    Returns one row per document with ``doc_id``, ``text`` (the retained lines, unchanged),
    ``n_lines`` and ``removed`` (the zero-based numbers of the dropped lines). Text is split on line
    feeds. Lines without a letter or digit are always retained, so null or empty text counts as one
    retained, empty line. Long lines are compared in full. Rows with a null id are dropped, and
    duplicate ids resolve to the row with the greatest text. Other columns are ignored, and empty
    input produces empty output.
    """
    if not (0 < min_similarity <= 1 and 0 <= max_distance < n_blocks <= 64):
        raise ValueError(
            "need 0 < min_similarity <= 1 and 0 <= max_distance < n_blocks <= 64"
        )
    if n_bands < 1:
        raise ValueError("need n_bands >= 1")
    docs = documents(docs)
    word = _WORD_OF_LETTERS if ignore_numbers else _WORD
    digests = "xxhash64(form) AS digest", "hash(form) AS second_digest"
    lines_with_ids = _extract_normalized_lines(docs, word).selectExpr(
        "*", *digests, "monotonically_increasing_id() AS id"
    )
    with staged(lines_with_ids) as staged_lines:
        lines = staged_lines.where("n_chars > 0")
        first_occurrences = stage(
            _get_first_occurrences(lines, "digest", "second_digest", "n_chars")
        ).hint("shuffle_hash")
        distinct_lines = _repartition_distinct_forms(lines, first_occurrences)
        members = _find_bucket_members(
            distinct_lines, block_masks(max_distance, n_blocks), min_similarity, n_bands
        )
        candidates = first_occurrences.join(members, "id").hint("shuffle_hash")
        with staged(lines.join(candidates, "id")) as candidate_lines:
            near_duplicates = stage(
                _find_near_duplicates(candidate_lines, min_similarity)
            )
        exact_duplicates = lines.join(first_occurrences, "id", "anti").select(
            near_duplicates.columns
        )
        removed_agg = F.expr("sort_array(collect_list(line_no)) AS removed")
        removed = stage(
            exact_duplicates.union(near_duplicates).groupBy("doc_id").agg(removed_agg)
        )

    retained_lines = (
        "transform(array_except(sequence(0, size(lines) - 1), removed), i -> lines[i])"
    )
    deduped_text = let("lines", _LINES, rf"array_join({retained_lines}, '\n')")
    return join_annotations(docs, removed, "left").selectExpr(
        "doc_id",
        f"IF(removed IS NULL, text, {deduped_text}) AS text",
        r"octet_length(text) - octet_length(replace(text, '\n')) + 1L AS n_lines",
        "coalesce(removed, array()) AS removed",
    )


def fingerprint_lines(docs: DataFrame, word: str = _WORD) -> DataFrame:
    """Return the position, digest, length and SimHash of each non-empty normalized line."""
    lines = _extract_normalized_lines(docs, word).withColumn(
        "digest", F.xxhash64("form")
    )
    return _compute_simhash(lines, "doc_id", "line_no", "digest", "n_chars")


def _compute_simhash(lines: DataFrame, *key_cols: str) -> DataFrame:
    """Return ``key_cols``, which must uniquely identify a line, and each line's ``simhash``.

    Each bit is a majority vote over the hashes of the distinct words. One sum counts four bit
    positions in 16-bit lanes. A line with enough words to overflow a lane is first reduced, bit by
    bit, to a single vote.
    """
    has_majority = (
        "2 * size(filter(hashes, bits -> getbit(bits, bit) = 1)) > size(hashes)"
    )
    add_bit = f"(found, bit) -> found | shiftleft(bigint({has_majority}), bit)"
    votes = (
        f"CASE WHEN n_chars = 0 THEN NULL WHEN size(hashes) < {1 << 15} THEN hashes"
        f" ELSE array(aggregate(sequence(0, 63), 0L, {add_bit})) END AS votes"
    )
    hashes = (
        "array_distinct(transform(split(form, ' '), word -> xxhash64(word))) AS hashes"
    )
    # Bias each counter so that only a strict majority sets the second-highest bit of its lane.
    bias = F.expr(f"{_LANES} * ({(1 << 14) - 1} - count(*) DIV 2) AS head_start")
    sums = (F.expr(f"sum((bits >> {bit}) & {_LANES}) AS sum{bit}") for bit in range(16))
    majority_bits = (
        f"((((sum{bit} + head_start) >> 14) & {_LANES}) << {bit})" for bit in range(16)
    )
    return (
        lines.selectExpr("*", hashes)
        .selectExpr(*key_cols, votes)
        # With a plain explode, Spark would recompute the votes just to check that there are any.
        .selectExpr(*key_cols, "explode_outer(votes) AS bits")
        .where("bits IS NOT NULL")
        .groupBy(*key_cols)
        .agg(bias, *sums)
        .selectExpr(*key_cols, f"{' | '.join(majority_bits)} AS simhash")
    )


def block_masks(max_distance: int, n_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``n_blocks - max_distance`` blocks."""
    boundaries = [64 * block // n_blocks for block in range(n_blocks + 1)]
    blocks = [(1 << end) - (1 << start) for start, end in pairwise(boundaries)]
    masks = map(sum, combinations(blocks, n_blocks - max_distance))
    return [mask - (mask >> 63 << 64) for mask in masks]


def _normalize_line_sql(word: str) -> str:
    """Build SQL that normalizes ``line`` into ``form``.

    The regex matches whole runs of space-separated words to reduce the number of matches.
    """
    return f"concat_ws(' ', regexp_extract_all(lower(line), r'{word}(?: {word})*+', 0)) AS form"


def _extract_normalized_lines(docs: DataFrame, word: str) -> DataFrame:
    """Return each line's ``doc_id``, ``line_no``, normalized text (``form``) and its ``n_chars``."""
    lines = docs.selectExpr("doc_id", f"posexplode({_LINES}) AS (line_no, line)")
    normalized = lines.selectExpr("doc_id", "line_no", _normalize_line_sql(word))
    return normalized.selectExpr("*", "length(form) AS n_chars")


def _get_first_occurrences(lines: DataFrame, *key_cols: str) -> DataFrame:
    """Return the first line's ``id`` and the row count (``n_copies``) per ``key_cols`` group."""
    first_id = F.expr("min_by(id, (doc_id, line_no)) AS id")
    return (
        lines.groupBy(*key_cols)
        .agg(first_id, F.expr("count(*) AS n_copies"))
        .drop(*key_cols)
    )


def _repartition_distinct_forms(
    lines: DataFrame, first_occurrences: DataFrame
) -> DataFrame:
    """Return the distinct lines, partitioned by ``id`` so per-line aggregations need no shuffle."""
    n_partitions = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(n_partitions, ceil(first_occurrences.count() / _FORMS_PER_TASK))
    partitioned = lines.select("id", "n_chars", "form").repartition(n_partitions, "id")
    # Spark would push a semi join below the repartition and shuffle the lines twice.
    return partitioned.join(
        first_occurrences.select("id").repartition(n_partitions, "id"), "id"
    )


def _ngram_width_sql(n_chars: str) -> str:
    """Build SQL for the n-gram width, which grows with line length to avoid chance matches."""
    return f"least(greatest(int(log2({n_chars})) - 1, {_LEAST_GRAM_CHARS}), {_MOST_GRAM_CHARS})"


def _rank_ngrams(lines: DataFrame, min_similarity: float) -> DataFrame:
    """Compute the ``rank`` of each candidate MinHash n-gram per line, ``width`` and ``third``.

    A pair is matched at the width of its longer line, so each line also uses the widths of any
    longer near duplicates it could have. N-grams are ranked by prefix, since a typo changes fewer
    prefixes than whole n-grams. Only low sampling values become the minimum, so other n-grams are
    skipped, except at the start of a third, which may consist of just a few repeated n-grams.
    """
    max_length = f"int(n_chars / {min_similarity:.6f}BD)"
    widths = f"explode(sequence({_ngram_width_sql('n_chars')}, {_ngram_width_sql(max_length)})) AS width"
    # UTF-32 is fixed-width, so an n-gram can be sliced without scanning the preceding text.
    chars = "encode(concat(' ', form, ' '), 'UTF-32') AS chars"
    start, end = (
        f"int((third + {offset}) * (n_chars + 2L - width) DIV 3)" for offset in (0, 1)
    )
    thirds = lines.selectExpr("id", "n_chars", chars).selectExpr("*", widths)
    thirds = thirds.selectExpr("*", "explode(array(0, 1, 2)) AS third").selectExpr(
        "*",
        f"{start} AS start",
        f"{end} AS end",
        f"IF(width < {_MOST_GRAM_CHARS}, 8, 12) AS head_bytes",
        f"int({1 << _LOT_BITS} * greatest({6 * _N_BINS} / (n_chars + 3 - width), 1 / 8)) AS n_low",
    )
    prefix_hash = "hash(substr(chars, 4 * place + 1, head_bytes))"
    ngram_hash = (
        f"xxhash64(substr(chars, 4 * place + 1, 4 * width)) >>> {64 - _GRAM_BITS}"
    )
    rank = (
        f"(bigint({prefix_hash}) << {_GRAM_BITS + _PLACE_BITS}) | (({ngram_hash}) << {_PLACE_BITS})"
        f" | least(place, {(1 << _PLACE_BITS) - 1}) AS rank"
    )
    return (
        thirds.selectExpr("*", "explode(sequence(start, end)) AS place")
        .where(
            f"place < start + {_N_BINS} OR ({prefix_hash} & {(1 << _LOT_BITS) - 1}) < n_low"
        )
        .selectExpr("id", "width", "third", rank)
    )


def _band_sql(band: int) -> str:
    """Build SQL for a band hash. Each band uses its own three bins and gap quantization offsets."""
    cycle = band // _N_BINS
    bins = band, 7 * band + 5 * cycle, 11 * band + 10 * cycle + cycle // _N_BINS
    ranks = [
        f"least{third}_{bin_index % _N_BINS}" for third, bin_index in enumerate(bins)
    ]
    positions = (f"({rank} & {(1 << _PLACE_BITS) - 1})" for rank in ranks)
    gaps = (
        f"floor(2 * ln({right} - {left} + width) + {band * stride % 1:.3f}D)"
        for (left, right), stride in zip(pairwise(positions), (0.618, 0.414))
    )
    ngram_hashes = (f"{rank} >> {_PLACE_BITS}" for rank in ranks)
    return f"bigint(hash({', '.join([*ngram_hashes, *gaps])}))"


def _compute_minhash_bands(
    lines: DataFrame, min_similarity: float, n_bands: int
) -> DataFrame:
    """Compute the MinHash bands for each ``id`` and n-gram ``width``, packed two per column.

    N-grams are hashed only once: XORing the bin bits of their ranks sorts each bin first in turn.
    """
    bins = range(_N_BINS)
    min_ranks = (
        F.expr(f"min(rank ^ ({n}L << {64 - _BIN_BITS})) AS least{n}") for n in bins
    )
    pivoted_ranks = (
        F.expr(f"min(IF(third = {third}, least{n}, NULL)) AS least{third}_{n}")
        for third in range(3)
        for n in bins
    )
    # A lambda stops Spark codegen from fusing all bands into a method too large for the JVM to compile.
    width = f"{let('same', 'width', 'same')} AS width"
    packed_bands = (
        f"({_band_sql(band)} << 32) | ({_band_sql(band + 1)} & {(1 << 32) - 1}L) AS bands{band // 2}"
        for band in range(0, n_bands, 2)
    )
    return (
        _rank_ngrams(lines, min_similarity)
        .groupBy("id", "width", "third")
        .agg(*min_ranks)
        .groupBy("id", "width")
        .agg(*pivoted_ranks)
        .selectExpr("id", width, *packed_bands)
    )


def _build_signatures(
    lines: DataFrame, min_similarity: float, n_bands: int
) -> DataFrame:
    """Add ``simhash`` to the ``_compute_minhash_bands`` rows, non-null only at a line's own width."""
    fingerprints = _compute_simhash(lines, "id", "n_chars").hint("shuffle_hash")
    own_width_simhash = F.expr(
        f"IF(width = {_ngram_width_sql('n_chars')}, simhash, NULL)"
    )
    bands = _compute_minhash_bands(lines, min_similarity, n_bands)
    return (
        bands.join(fingerprints, "id")
        .withColumn("simhash", own_width_simhash)
        .drop("n_chars")
    )


def _find_bucket_members(
    lines: DataFrame, masks: list[int], min_similarity: float, n_bands: int
) -> DataFrame:
    """Return each line that shares a bucket, with its ``shared`` buckets and their ``anchors``.

    Bands are shuffled in batches to limit disk usage.
    """
    block_keys = [f"xxhash64({i}, simhash & {mask}L)" for i, mask in enumerate(masks)]
    band_keys = [
        f"(({8 * band}L + width) << 32) + shiftright(bands{band // 2} << {32 * (band % 2)}, 32)"
        for band in range(n_bands)
    ]
    with staged(_build_signatures(lines, min_similarity, n_bands)) as signatures:
        bucket_dfs = [
            stage(
                _find_shared_buckets(
                    signatures.where("simhash IS NOT NULL"), block_keys
                )
            )
        ]
        for start in range(0, n_bands, _BANDS_PER_PASS):
            bucket_dfs.append(
                stage(
                    _find_shared_buckets(
                        signatures, band_keys[start : start + _BANDS_PER_PASS]
                    )
                )
            )
    bucket_aggs = F.expr("collect_list(bucket) AS shared"), F.expr(
        "collect_set(anchor) AS anchors"
    )
    memberships = reduce(DataFrame.union, bucket_dfs).repartition("id").distinct()
    return stage(memberships.groupBy("id").agg(*bucket_aggs))


def _find_shared_buckets(signatures: DataFrame, key_exprs: list[str]) -> DataFrame:
    """Return ``bucket`` and ``id`` for blocking keys shared by multiple lines, using one shuffle.

    Near duplicates share many keys. The bucket id is a hash of its members, so those keys collapse
    into one bucket. Its ``anchor`` is the smallest member id.
    """
    keyed = signatures.selectExpr(
        "id", f"explode(array({', '.join(key_exprs)})) AS key"
    ).dropna()
    # Nearly all keys are unique. A window sort finds them faster than aggregating and joining back.
    key_window = "OVER (PARTITION BY key)"
    shared = keyed.selectExpr("*", f"count(*) {key_window} AS n_members").where(
        "n_members > 1"
    )
    return shared.selectExpr(
        f"bit_xor(xxhash64(id)) {key_window} AS bucket",
        f"min(id) {key_window} AS anchor",
        "id",
    )


def _find_near_duplicates(spellings: DataFrame, min_similarity: float) -> DataFrame:
    """Return ``doc_id`` and ``line_no`` of the candidate lines connected to an earlier line.

    A group of near duplicates produces a slightly different bucket for every key, but these have
    few distinct anchors. Buckets with the same anchor are therefore linked as one bucket, within
    which a pair must still share a key.
    """
    # The most frequent line tends to be the original, which is close to all its near duplicates.
    # Using the same priority in every bucket also compares each line with the same few pivots.
    priority = "second_digest - (n_copies << 32) AS priority"
    item = "(id, n_chars, shared) AS item"
    items = spellings.selectExpr("explode(anchors) AS bucket", item, priority)
    max_edits = _max_edits_sql("greatest(a.n_chars, b.n_chars)", min_similarity)
    contents = spellings.selectExpr("id", "form AS content")
    groups = linked_groups(
        stage(items),
        f"abs(a.n_chars - b.n_chars) <= {max_edits} AND arrays_overlap(a.shared, b.shared)",
        partial(_verified, spellings, min_similarity),
        metric=Metric(
            partial(_edit_bounds, spellings, min_similarity), max_edits, contents
        ),
    )
    grouped = spellings.join(groups, "id", "left").selectExpr(
        "id", "doc_id", "line_no", "coalesce(group_id, id) AS group_id"
    )
    return spellings.join(
        _get_first_occurrences(grouped, "group_id"), "id", "anti"
    ).select("doc_id", "line_no")


def _max_edits_sql(n_chars: str, min_similarity: float) -> str:
    return f"int({n_chars} * (1 - {min_similarity:.6f}BD))"


def _trim_common_affixes_sql(body: str) -> str:
    """Build SQL that evaluates ``body`` with the trimmed lines bound to ``core.a`` and ``core.b``.

    Trimming the common prefix and suffix preserves the edit distance and leaves short strings for
    lines from the same template. The search runs on bytes, since indexing by character requires
    scanning all the preceding text.
    """

    def common_length_sql(start: str, max_bytes: str) -> str:
        is_common = " = ".join(
            f"substr(raw.{side}, {start}, 1 << bit)" for side in "ab"
        )
        next_length = (
            f"IF(n + (1 << bit) <= {max_bytes} AND {is_common}, n + (1 << bit), n)"
        )
        bits = f"reverse(sequence(0, int(log2({max_bytes} + 1))))"
        return f"aggregate({bits}, 0, (n, bit) -> {next_length})"

    def align_to_char_boundary(n_bytes: str, next_byte_pos: str) -> str:
        is_continuation_byte = (
            f"n > 0 AND substr(raw.a, {next_byte_pos}, 1) BETWEEN X'80' AND X'BF'"
        )
        return f"aggregate(array(1, 2, 3), {n_bytes}, (n, turn) -> n - int({is_continuation_byte}))"

    min_bytes = "least(octet_length(of_a), octet_length(of_b))"
    raw = f"struct(binary(of_a) AS a, binary(of_b) AS b, {min_bytes} AS n_bytes)"
    prefix_bytes = align_to_char_boundary(
        common_length_sql("n + 1", "raw.n_bytes"), "n + 1"
    )
    suffix_bytes = align_to_char_boundary(
        common_length_sql("-n - (1 << bit)", "raw.n_bytes - n_head"), "-n"
    )
    trimmed_fields = (
        f"string(substr(raw.{side}, n_head + 1, length(raw.{side}) - n_head - n_tail)) AS {side}"
        for side in "ab"
    )
    trimmed = let(
        "n_head",
        prefix_bytes,
        let("n_tail", suffix_bytes, f"struct({', '.join(trimmed_fields)})"),
    )
    return let("core", let("raw", raw, trimmed), body)


def _edit_distance_sql(a: str, b: str, limit: str) -> str:
    """Build SQL for the edit distance, or null if it exceeds ``limit``.

    Passing a threshold to ``levenshtein`` only speeds it up when the threshold is low.
    """
    is_low_limit = f"3 * {limit} < octet_length({a})"
    distance = (
        f"IF({is_low_limit}, levenshtein({a}, {b}, {limit}), levenshtein({a}, {b}))"
    )
    return let("edits", distance, f"IF(edits < 0 OR edits > {limit}, NULL, edits)")


def _edit_distance_upper_bound_sql(
    a: str, b: str, limit: str, min_pieces: int = 1
) -> str:
    """Build SQL for an upper bound on the edit distance, tight and cheap for near duplicates.

    One string is split at regular intervals, and the other where the same substring occurs,
    searching from slightly before that position. The per-segment edits form a valid edit script
    for the whole string, however well the splits align. The result is null if any single segment
    needs more than ``limit`` edits, or if there are fewer than ``min_pieces`` segments.
    """
    step = f"(int(1.5 * sqrt(octet_length({a}))) + 1)"
    # Spark would not push a predicate into a join if it contained a sequence() with a step.
    last_index = f"int(greatest(length({a}) - {_LANDMARK_CHARS + 1}, 0) DIV {step})"
    starts = f"transform(sequence(0, {last_index}), i -> 1 + i * {step})"
    match_pos = (
        f"locate(substr({a}, x, {_LANDMARK_CHARS}), {b}, greatest(x - {step}, 1))"
    )
    matches = f"transform({starts}, x -> named_struct('x', x, 'y', {match_pos}))"
    endpoints = f"named_struct('x', 1, 'y', 1), named_struct('x', length({a}) + 1, 'y', length({b}) + 1)"
    split_points = f"concat(filter({matches}, cut -> cut.y > 0), array({endpoints}))"

    def segments_sql(text: str, positions: str) -> str:
        segment = f"substr({text}, at[i - 1], at[i] - at[i - 1])"
        return let(
            "at", positions, f"transform(sequence(1, size(at) - 1), i -> {segment})"
        )

    segment_arrays = f"{segments_sql(a, 'sort_array(cuts.x)')}, {segments_sql(b, 'sort_array(cuts.y)')}"
    distances = f"zip_with({segment_arrays}, (x, y) -> IF(x = y, 0, {_edit_distance_sql('x', 'y', limit)}))"
    total = f"aggregate({distances}, 0, (total, edits) -> total + edits)"
    return let("cuts", split_points, f"IF(size(cuts) > {min_pieces:d}, {total}, NULL)")


def _spelled_out(spellings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Join the normalized text onto each pair as ``of_a`` and ``of_b``.

    The result is repartitioned to avoid skew, since a few lines appear in most pairs.
    """
    for side in "ab":
        pairs = pairs.join(
            spellings.selectExpr(f"id AS {side}", f"form AS of_{side}"), side
        )
    n_partitions = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pairs.repartition(n_partitions, F.xxhash64("a", "b"))


def _edit_bounds(
    spellings: DataFrame, min_similarity: float, pairs: DataFrame
) -> DataFrame:
    """Add ``low`` and ``high`` edit distance bounds, tight up to three times the allowed edits."""
    limit = (
        f"3 * {_max_edits_sql('greatest(length(of_a), length(of_b))', min_similarity)}"
    )
    distance_args = "core.a", "core.b", "most"
    distance = _trim_common_affixes_sql(
        f"IF(is_stray, {_edit_distance_sql(*distance_args)}, {_edit_distance_upper_bound_sql(*distance_args)})"
    )
    upper_bound = let("most", limit, distance)
    length_diff = "abs(length(of_a) - length(of_b))"
    lower_bound = (
        f"greatest({length_diff}, IF(is_stray, coalesce(high, {limit} + 1), 0)) AS low"
    )
    with_upper_bound = _spelled_out(spellings, pairs).withColumn(
        "high", F.expr(upper_bound)
    )
    return with_upper_bound.selectExpr(*pairs.columns, lower_bound, "high")


def _verified(
    spellings: DataFrame, min_similarity: float, pairs: DataFrame
) -> DataFrame:
    """Return the pairs within their allowed edit distance.

    The exact distance is computed only when the cheaper bounds are inconclusive.
    """
    max_edits = _max_edits_sql("greatest(length(of_a), length(of_b))", min_similarity)
    distance_args = "core.a", "core.b", "allowed"
    is_short = "greatest(length(core.a), length(core.b)) <= allowed"
    # Outlier pairs already include their text. They rarely link, so the upper bound is only worth
    # computing for very long lines.
    has_text = "of_a" in pairs.columns
    is_long = f"octet_length(core.a) > {(256 if has_text else 8) * _LANDMARK_CHARS}"
    bound_within_limit = f"{is_long} AND {_edit_distance_upper_bound_sql(*distance_args, min_pieces=2)} <= allowed"
    distance_within_limit = f"{_edit_distance_sql(*distance_args)} IS NOT NULL"
    is_match = let(
        "allowed",
        max_edits,
        _trim_common_affixes_sql(
            f"{is_short} OR {bound_within_limit} OR {distance_within_limit}"
        ),
    )
    if has_text:
        return pairs.where(is_match).select("a", "b")
    # Use inline() because Spark would push a filter below the repartition.
    matched_pair = f"inline(IF({is_match}, array((a, b)), NULL))"
    return _spelled_out(spellings, pairs).selectExpr(matched_pair)
