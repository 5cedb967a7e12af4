"""Keep one occurrence of every line that recurs across documents, also with small changes.

Lines are normalized and equal ones counted as one.  MinHash samples of the words bring lines
that share most of them into common buckets, and a 64-bit SimHash tells chance meetings there
apart.  Within a bucket an edit similarity decides; of every connected group of lines the first
occurrence stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankframe.llm.components import connected_groups, paired_parts
from rankframe.llm.storage import key_filter, may_hold, read_table, stored
from rankframe.llm.words import measured_words, mix, slices, word_hashes

#: Shorter lines are near to many that say something else; only their exact copies count.
LEAST_WORDS = 5
#: Buckets of a line, and the samples that lines of one bucket share.
BANDS, BAND_SAMPLES = 12, 4
#: SimHash bits in which near lines may differ; unrelated ones differ in about 32.
MOST_BITS = 22
#: Edit similarity of near lines: 1 - distance / length of the longer one.
SIMILARITY = 0.8
#: Lines compared with each other in one task.
TASK_LINES = 4_000
#: Pairs whose edit distances are computed side by side, and the length from which each is computed alone.
PAIRS_AT_ONCE, LONG_LINE = 128, 10_000
#: More edits than any two such lines need.
FAR = 12_000


def _line_keys(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Content key of every line, from its word hashes."""
    counts = np.diff(bounds)
    keys = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        # A word counts by its place too, so that the same words in another order differ.
        place = np.arange(len(words)) - np.repeat(bounds[:-1], counts)
        keys[filled] = np.add.reduceat(mix(words + mix(place.astype(np.uint64))), bounds[filled])
    return keys.view(np.int64)


def _simhashes(words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """SimHash of the words of every line."""
    counts = np.diff(bounds)
    sims = np.zeros(len(counts), dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        sims[filled] = _majority_bits(words, bounds[filled], counts[filled])
    return sims.view(np.int64)


def _without_repeats(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places that hold every word, most only once, and for each word which of them holds it."""
    slot = (words & np.uint64(0x3FFFF)).view(np.int64)
    holder = np.zeros(1 << 18, dtype=np.int64)
    holder[slot] = np.arange(len(words))
    held = holder[slot]
    held = np.where(words[held] == words, held, np.arange(len(words)))
    chosen = np.zeros(len(words), dtype=bool)
    chosen[held] = True
    return np.flatnonzero(chosen), (np.cumsum(chosen) - 1)[held]


def _bands(words: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Bucket numbers of every line, a row for each; every line has words.

    A word is drawn in proportion to the square of its length: long words make up most of an edit
    similarity, and short frequent ones would bring many unrelated lines together.
    """
    out = np.zeros((len(starts), BANDS), dtype=np.uint64)
    factors = mix(np.arange(1, BANDS * BAND_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
    at, own = _without_repeats(words)
    words, share = words[at], -1 / lengths[at].astype(np.float32) ** 2
    for k, factor in enumerate(factors):
        drawn = ((words * factor) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)
        least = np.minimum.reduceat((np.log(drawn * np.float32(2**-24)) * share).take(own), starts)
        out[:, k // BAND_SAMPLES] = mix(out[:, k // BAND_SAMPLES] * np.uint64(31) + least.view(np.uint32))
    return (out >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _majority_bits(words: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For every line, the bits that more than half of its word hashes have.

    Eight bits are counted at once in the bytes of one integer, for runs of at most 255 words.
    """
    runs = -(-counts // 255)
    first = np.cumsum(runs) - runs
    begins = np.repeat(starts - 255 * first, runs) + 255 * np.arange(runs.sum())
    most = (counts // 2)[:, None]
    out = np.zeros((len(starts), 8), dtype=np.uint8)
    for bit in range(8):
        ones = np.add.reduceat((words >> np.uint64(bit)) & np.uint64(0x0101010101010101), begins)
        ones = ones.view(np.uint8).reshape(-1, 8)
        if len(begins) > len(starts):
            ones = np.add.reduceat(ones, first, axis=0, dtype=np.int64)
        out |= (ones > most).astype(np.uint8) << bit
    return out.view(np.uint64).ravel()


def _split_lines(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray, list[str]]]:
    """Per slice of texts: text number, line number and line."""
    for begin, end in slices(texts, 500_000):
        lines = [(t or "").split("\n") for t in texts[begin:end]]
        number = np.concatenate([np.arange(len(own)) for own in lines])
        text = np.repeat(np.arange(begin, end), [len(own) for own in lines])
        yield text, number, [line for own in lines for line in own]


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All lines that have words; of equal ones in a slice, only the first has buckets."""
    for batch in batches:
        for text, number, lines in _split_lines(batch.column(1).to_pylist()):
            words, lengths, bounds = measured_words(lines)
            counts = np.diff(bounds)
            at = np.flatnonzero(counts)
            keys = _line_keys(words, bounds)[at]
            bands = np.zeros((0, BANDS), dtype=np.int32)
            compared = np.zeros(len(at), dtype=bool)
            compared[np.unique(keys, return_index=True)[1]] = True
            compared &= counts[at] >= LEAST_WORDS
            if len(at):
                bands = _bands(words, lengths, bounds[at])[compared]
            ends = np.concatenate([[0], np.cumsum(compared * BANDS)]).astype(np.int32)
            yield pa.record_batch(
                [batch.column(0).take(pa.array(text[at])), pa.array(number[at].astype("int32")), pa.array(keys),
                 pa.array(_simhashes(words, bounds)[at]), pa.ListArray.from_arrays(pa.array(ends), pa.array(bands.ravel()))],
                ["doc_id", "line_no", "key", "sim", "bands"],
            )


def _whole_groups(batches: Iterator[pa.RecordBatch], by: int) -> Iterator[pa.Table]:
    """The rows of ``batches``, cut only where one of the first ``by`` columns changes; they come sorted."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changes = np.zeros(batch.num_rows, dtype=bool)
        for k in range(by):
            own = batch.column(k).to_numpy()
            changes[1:] |= own[1:] != own[:-1]
            changes[0] |= bool(held) and held[-1].column(k)[-1].as_py() != own[0]
        if changes.any():
            last = int(np.flatnonzero(changes)[-1])
            if held or last:
                yield pa.Table.from_batches([*held, batch.slice(0, last)])
            held = []
            batch = batch.slice(last)
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _tie_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each bucket that their SimHashes connect, with the first one of them and the bit of the band."""
    for rows in _whole_groups(batches, 1):
        bucket, key, sim = (c.to_numpy() for c in rows.columns)
        # Most lines are alone in their buckets, so only the others are sorted by key.
        same = bucket[1:] == bucket[:-1]
        met = np.flatnonzero(np.append(same, False) | np.append(False, same))
        met = met[np.lexsort((key[met], bucket[met]))]
        bucket, key, sim = bucket[met], key[met], sim[met]
        new = np.ones(len(key), dtype=bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (key[1:] != key[:-1])
        bucket, key, sim = bucket[new], key[new], sim[new]
        first = _connected_in_buckets(bucket, sim)
        tied = np.bincount(first, minlength=len(first))[first] > 1
        band = np.left_shift(1, (bucket + (1 << 31)) >> 32).astype(np.int32)
        yield pa.record_batch([pa.array(key[tied]), pa.array(key[first][tied]), pa.array(band[tied])], ["id", "first", "bands"])


def _connected_in_buckets(bucket: np.ndarray, sim: np.ndarray) -> np.ndarray:
    """For every row, the first row that near SimHashes within its bucket connect it with.

    All rows of a bucket are compared with each other, unless all are near its first one.
    """
    rows = np.arange(len(bucket))
    begins = np.ones(len(bucket), dtype=bool)
    begins[1:] = bucket[1:] != bucket[:-1]
    start = np.maximum.accumulate(np.where(begins, rows, 0))
    near = np.bitwise_count((sim ^ sim[start]).view(np.uint64)) <= MOST_BITS
    first = np.where(near, start, rows)
    left = rows[np.bincount(start, ~near, minlength=len(rows))[start] > 0]
    step = 1
    while len(left):
        left = left[left + step < len(rows)]
        left = left[bucket[left] == bucket[left + step]]
        a = left[np.bitwise_count((sim[left] ^ sim[left + step]).view(np.uint64)) <= MOST_BITS]
        b = a + step
        while len(a := a[apart := first[a] != first[b]]):
            b = b[apart]
            low, high = np.minimum(first[a], first[b]), np.maximum(first[a], first[b])
            np.minimum.at(first, high, low)
            while (first[first] != first).any():
                first = first[first]
        step += 1
    return first


def _same_start(a: str, b: str) -> int:
    """How many signs two lines begin with alike."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def _differing(a: str, b: str) -> tuple[str, str]:
    """Two lines without what they begin or end with alike, which costs no edits; both reversed or none."""
    same = _same_start(a, b)
    a, b = a[same:][::-1], b[same:][::-1]
    same = _same_start(a, b)
    return a[same:], b[same:]


#: Words skipped in two lines where they differ, fewest first.
_SKIPS = sorted(((x, y) for x in range(4) for y in range(4) if x or y), key=lambda s: (max(s), abs(s[0] - s[1])))


def _word_edits(a: str, b: str, most: int) -> int:
    """Edits that turn ``a`` into ``b`` word by word, often more than needed; counted up to ``most`` + 1."""
    own, other = a.split(" "), b.split(" ")
    i = j = edits = 0
    while edits <= most:
        for x, y in zip(own[i:] if i else own, other[j:] if j else other):
            if x != y:
                break
            i, j = i + 1, j + 1
        if i == len(own) or j == len(other):
            return edits + max(sum(map(len, own[i:])) + len(own) - i, sum(map(len, other[j:])) + len(other) - j)
        for x, y in _SKIPS:
            if own[i + x : i + x + 2] == other[j + y : j + y + 2]:
                break
        else:
            return most + 1
        edits += max(sum(map(len, own[i : i + x])) + x, sum(map(len, other[j : j + y])) + y)
        i, j = i + x, j + y
    return edits


def _alike(a: str, b: str) -> bool:
    """Whether two lines have an edit similarity of SIMILARITY or more."""
    most = int(max(len(a), len(b)) * (1 - SIMILARITY) + 1e-9)
    # Replacing the words that differ in place often takes few enough edits.
    own, other = a.split(" "), b.split(" ")
    if len(own) == len(other) and sum(max(len(x), len(y)) for x, y in zip(own, other) if x != y) <= most:
        return True
    a, b = _differing(a, b)
    if max(len(a), len(b)) <= most:
        return True
    if abs(len(a) - len(b)) > most:
        return False
    # A column of the distance table is held as the bits of its upward and downward steps.
    places: dict[str, int] = {}
    for k, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << k
    full, distance = (1 << len(a)) - 1, len(a)
    up, down = full, 0
    for left, c in zip(range(len(b) - 1, -1, -1), b):
        same = places.get(c, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | full & ~(across | up), up & across
        distance += (more >> len(a) - 1 & 1) - (less >> len(a) - 1 & 1)
        if distance - left > most:
            return False
        more, less = more << 1 | 1, less << 1
        same |= down
        up, down = full & (less | ~(same | more)), full & more & same
    return distance <= most


def _sign_pairs(lines: list[str]) -> np.ndarray:
    """How often each of 256 kinds of neighbouring signs occurs, a row for each line.

    One edit changes two of them at most, which rules out most lines before their edit distance
    is computed.
    """
    signs = np.frombuffer("\0".join([*lines, ""]).encode("utf-32-le"), dtype="<u4")
    line = np.cumsum(signs == 0) - (signs == 0)
    kind = (signs[:-1] * np.uint32(0x9E3779B1) + signs[1:] * np.uint32(0x85EBCA6B)) >> np.uint32(24)
    within = (signs[:-1] != 0) & (signs[1:] != 0)
    places = line[:-1][within] * 256 + kind[within]
    return np.bincount(places, minlength=256 * len(lines)).reshape(-1, 256).astype(np.int32)


def _within(pairs: list[tuple[str, str]], most: np.ndarray) -> np.ndarray:
    """Whether ``most`` edits or fewer turn one line of each pair into the other.

    This is fastest if all lines are about as long.
    The distance tables of all pairs are filled side by side, one antidiagonal at a time.  Only
    diagonals on which a path of few enough edits can lie are kept, those of even and of odd
    number in turns.  What both lines of a pair are padded with at the end costs nothing.
    """
    pairs = [(a, b) if len(a) >= len(b) else (b, a) for a, b in pairs]
    longer, shorter = (np.array([len(p[k]) for p in pairs]) for k in (0, 1))
    ahead = longer - shorter
    spare = np.minimum(np.maximum(most - ahead, 0) // 2, shorter)
    below = -(-int(spare.max()) // 2)  # the lowest even diagonal is -2 * below
    width = below + int((ahead + spare).max()) // 2 + 1
    half = int((longer + shorter).max() + 1) // 2
    height = half + 2 * width + 2

    text = [np.frombuffer("".join(p[k] for p in pairs).encode("utf-32-le"), dtype="<u4") for k in (0, 1)]
    # One type for signs and distances, since numpy is several times slower on mixed ones.
    kind = np.uint16 if max(t.max(initial=0) for t in text) < 1 << 16 else np.uint32

    def signs(own: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The signs of each line in a column, with room before and after them."""
        out = np.zeros((height + width + 1, len(pairs)), dtype=kind)
        place = np.arange(len(own)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        out[place + width + 1, np.repeat(np.arange(len(pairs)), lengths)] = own
        return out

    down, across = signs(text[0], longer), signs(text[1], shorter)[::-1].copy()
    last = len(across) - 1
    even = np.full((width + 2, len(pairs)), FAR, dtype=kind)
    odd = np.full((width + 1, len(pairs)), FAR, dtype=kind)
    room, ones = np.empty_like(odd), np.ones_like(odd)
    even[below + 1] = 0
    alive = np.arange(len(pairs))
    for k in range(half):
        if k % 32 == 31:
            # Pairs with too many edits on every path are given up.
            left = np.minimum(even.min(axis=0), odd.min(axis=0)) <= most[alive]
            if 4 * np.count_nonzero(left) < 3 * len(left):
                alive = alive[left]
                if not len(alive):
                    break
                down, across, even, odd, room, ones = (t.compress(left, axis=1) for t in (down, across, even, odd, room, ones))
        # Rows of the lowest diagonal's cell in both tables of signs; the next cell is one further in each.
        for own, beside, i, j in ((odd, even, k - below, k + below + 1), (even[1:-1], odd, k + 1 - below, k + 1 + below)):
            i, j = i + width, last - (j + width)
            step = room[: len(own)]
            np.bitwise_xor(down[i : i + len(own)], across[j : j + len(own)], out=step)
            np.minimum(step, ones[: len(own)], out=step)
            own += step
            np.minimum(beside[:-1], beside[1:], out=step)
            step += 1
            np.minimum(own, step, out=own)
    near = np.zeros(len(pairs), dtype=bool)
    at, column = ahead[alive] // 2 + below + 1, np.arange(len(alive))
    near[alive] = np.where(ahead[alive] % 2 == 0, even[at, column], odd[np.minimum(at, width), column]) <= most[alive]
    return near


def _near_pairs(lines: list[str], left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
    """Those pairs of line numbers whose lines are alike."""
    open_pairs = []
    for i, j in zip(left.tolist(), right.tolist()):
        size = max(len(lines[i]), len(lines[j]))
        if size > LONG_LINE:
            if _alike(lines[i], lines[j]):
                yield i, j
            continue
        most = int(size * (1 - SIMILARITY) + 1e-9)
        a, b = _differing(lines[i], lines[j])
        if max(len(a), len(b)) <= most or _word_edits(lines[i], lines[j], most) <= most:
            yield i, j
        elif abs(len(a) - len(b)) <= most:
            open_pairs.append((len(a) + len(b), i, j, most, (a, b)))
    open_pairs.sort()
    for begin in range(0, len(open_pairs), PAIRS_AT_ONCE):
        _, i, j, most, pairs = zip(*open_pairs[begin : begin + PAIRS_AT_ONCE])
        near = _within(list(pairs), np.array(most))
        yield from ((i[k], j[k]) for k in np.flatnonzero(near))


def _compare_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ties every line of a task to the first one of its group of near lines.

    Each line is compared with the later ones of its task that it shares a bucket with and that are
    not in its group yet.  This is done for all tasks at once, for one line of each at first and
    then for ever more.
    """
    for rows in _whole_groups(batches, 2):
        task, part, ids, bands = (rows.column(k).to_numpy() for k in range(4))
        lines = rows.column(4).to_pylist()
        sims = _simhashes(*word_hashes(lines)).view(np.uint64)
        sizes = np.array([len(line) for line in lines])
        signs = np.concatenate([_sign_pairs(lines[a:b]) for a, b in slices(lines)])
        begins = np.flatnonzero(np.concatenate([[True], (task[1:] != task[:-1]) | (part[1:] != part[:-1])]))
        first = np.arange(len(ids))
        start = np.repeat(begins, np.diff(begins, append=len(ids)))
        end_of = dict(zip(begins.tolist(), [*begins[1:].tolist(), len(ids)]))

        def likely(i: int, end: int) -> np.ndarray:
            """Later lines that may be near line ``i`` and are not tied to it."""
            shorter, longer = np.minimum(sizes[i], sizes[i + 1 : end]), np.maximum(sizes[i], sizes[i + 1 : end])
            near = (np.bitwise_count(sims[i] ^ sims[i + 1 : end]) <= MOST_BITS) & (shorter >= longer * SIMILARITY - 1e-6)
            found = np.flatnonzero(near & (bands[i + 1 : end] & bands[i] != 0) & (first[i + 1 : end] != first[i]))
            change = signs[found + i + 1] - signs[i]
            change = np.maximum(np.maximum(change, 0).sum(axis=1), np.maximum(-change, 0).sum(axis=1))
            return found[change <= 2 * np.floor(longer[found] * (1 - SIMILARITY) + 1e-9)] + i + 1

        def tie(met: list[tuple[int, np.ndarray]]) -> None:
            if not met:
                return
            left = np.repeat([i for i, _ in met], [len(others) for _, others in met])
            for i, j in _near_pairs(lines, left, np.concatenate([others for _, others in met])):
                if first[i] != first[j]:
                    low, high = sorted((first[i], first[j]))
                    group = first[start[i] : end_of[int(start[i])]]
                    group[group == high] = low

        done, step, left = 0, 1, [*end_of.items()]
        while left:
            met, held = [], 0
            for begin, end in left:
                for i in range(begin + done, min(begin + done + step, end - 1)):
                    others = likely(i, end)
                    if len(others):
                        met.append((i, others))
                        held += len(others)
                    if held > 256 * PAIRS_AT_ONCE:
                        tie(met)
                        met, held = [], 0
            tie(met)
            done, step = done + step, 2 * step
            left = [(begin, end) for begin, end in left if begin + done < end - 1 and (first[begin:end] != begin).any()]
        tied = first != np.arange(len(ids))
        yield pa.record_batch([pa.array(ids[tied]), pa.array(ids[first[tied]])], ["id", "other"])


def _near_links(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Links that connect all lines of an edit similarity of SIMILARITY or more that share a bucket."""
    members = lines.select("key", "sim", F.posexplode("bands").alias("band", "number"))
    bucket = F.col("band") * F.lit(1 << 32) + F.col("number")
    members = members.select(bucket.alias("bucket"), "key", "sim").repartition("bucket").sortWithinPartitions("bucket")
    members = stored(members.mapInArrow(_tie_buckets, "id long, first long, bands int"), "line-buckets")
    wanted = docs.sparkSession.sparkContext.broadcast(key_filter(members, "id"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, lines in _split_lines(batch.column(0).to_pylist()):
                keys, at = np.unique(_line_keys(*word_hashes(lines)), return_index=True)
                held = may_hold(wanted.value, keys)
                plain = [re.sub(r"[\W_]+", " ", lines[k].lower()).strip() for k in at[held]]
                yield pa.record_batch([pa.array(keys[held]), pa.array(plain, pa.string())], ["id", "line"])

    found = docs.select("text").mapInArrow(find, "id long, line string").groupBy("id").agg(F.min("line").alias("line"))
    # Near lines meet in several buckets, mostly with the same first line, and are compared once for all of these.
    met = members.groupBy("id", F.col("first").alias("bucket")).agg(F.bit_or("bands").alias("bands"), F.lit(1).alias("load"))
    tasks = paired_parts(met, TASK_LINES)
    rows = tasks.join(found, "id").select("task", "part", "id", "bands", "line")
    rows = rows.repartition("task", "part").sortWithinPartitions("task", "part", "id")
    return rows.mapInArrow(_compare_lines, "id long, other long")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Every occurrence of a line that recurs: ``doc_id``, ``line_no`` from 0, ``group``, ``kept``.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  ``kept`` is true for the
    first occurrence of each group by ``doc_id`` and line number.  Case, punctuation and white
    space don't count.  Of lines of fewer than LEAST_WORDS words only exact copies recur, and
    lines without words never do.  Null and empty texts have no lines.  Rows with one ``doc_id`` are one document, and a null id comes first.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, line_no int, key long, sim long, bands array<int>"
    lines = stored(texts.mapInArrow(_hash_lines, schema), "lines")
    groups = connected_groups(_near_links(texts, lines)).withColumnRenamed("id", "key")
    grouped = lines.join(groups, "key", "left").select(
        "doc_id", "line_no", F.coalesce("group", "key").alias("group")
    )
    place = F.struct("doc_id", "line_no")
    firsts = grouped.groupBy("group").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    again = firsts.where(~F.col("first").eqNullSafe(F.col("last"))).select("group", "first")
    return grouped.join(again, "group").select("doc_id", "line_no", "group", place.eqNullSafe(F.col("first")).alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each recurring line kept in one document only; no document is dropped.

    All columns stay; ``n_chars``, if there is one, is brought up to date.
    """
    gone = repeated_lines(docs).where(~F.col("kept")).groupBy(F.col("doc_id").alias("gone_id"))
    gone = gone.agg(F.collect_set("line_no").alias("gone"))
    whole = docs.select(F.struct("*").alias("document"), F.col("doc_id").alias("own_id"), F.col("text").alias("own_text"))
    joined = whole.join(gone, F.col("own_id").eqNullSafe(F.col("gone_id")), "left")
    left = F.filter(F.split("own_text", "\n"), lambda line, k: ~F.array_contains("gone", k))
    text = F.when(F.col("gone").isNull(), F.col("own_text")).otherwise(F.array_join(left, "\n"))
    changed = {"text": text, "n_chars": F.length(text).cast(dict(docs.dtypes).get("n_chars", "long"))}
    return joined.select(*[changed.get(c, F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recurring lines of all documents and which occurrence stays."""
    return repeated_lines(read_table(spark, data_dir, "documents"))
