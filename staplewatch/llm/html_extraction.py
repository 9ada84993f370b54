"""Extract the main text of web pages by detecting boilerplate repeated within each host.

The words and block tags of a host's pages are concatenated, and a suffix array finds the long
substrings shared by distinct pages. Blocks covered by those substrings form the site template.
The remaining unique text locates the article, and its range of blocks is kept.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staplewatch.distributed.joins import broadcast_if_small
from staplewatch.distributed.workspace import (
    default_settings,
    checkpoint_rows,
    write_bucketed,
)
from staplewatch.llm.columns import whole_text
from staplewatch.llm.host_counts import (
    SHARD_KEY,
    HashCounts,
    count_single_shard,
    count_across_shards,
)
from staplewatch.llm.html_blocks import (
    TextBlock,
    Element,
    pack_layout,
    pack_texts,
    parse_blocks,
    unpack_blocks,
    unpack_texts,
)
from staplewatch.llm.repeats import DeduplicatedRows
from staplewatch.llm.staging import WRITE_SETTINGS, Scratch, store
from staplewatch.llm.suffix_array import (
    Substrings,
    max_covering_counts,
    substring_hashes,
    substring_starts,
)
from staplewatch.llm.urls import url_host, url_path
from staplewatch.llm.words import (
    TokenizedTexts,
    hash_strings,
    is_run_start,
    split_words,
)

# Fraction of a block's words that must be repeated for the block to count as repeated. It is below
# 1 because templates contain variable text such as dates and names.
MIN_COVERAGE_RATIO = 0.8
# Minimum (page count, fraction of the host's pages) for a repeated block to count as template. Text
# marked up as an article needs higher thresholds, since articles also quote each other.
TEMPLATE_THRESHOLDS = (2, 0.5)
ARTICLE_THRESHOLDS = (4, 0.8)
# The equivalent thresholds for the template of a single section of a host.
SECTION_THRESHOLDS = (4, 0.5)
# A page with less than this fraction of its text outside the template is a near duplicate.
MIN_UNIQUE_TEXT_RATIO = 0.02
HEADING_CHARS = 60

SHARDS_PER_TASK = 4
# Pages of large hosts are shuffled in this many rounds; only one round has shuffle files at a time.
SHUFFLE_ROUNDS = 2
# Width of a substring's short hash for a single-shard host. Doubling the shards adds one bit.
SHORT_HASH_BITS = 24
# Low bits of a short hash that are always reserved for the page index.
_PAGE_BITS = 24

_PASSTHROUGH_COLUMNS = ["page_id", "url", "copies"]
_PARSED_COLUMNS = ["digest", "layout", "texts"]
_LANGUAGE_PATTERN = r"""(?i)<html(?=\s)[^<>]*?\slang\s*=\s*["']?([a-z]+)"""


class _Page(NamedTuple):
    blocks: list[TextBlock]
    # Number of pages that contain each block, including this page.
    shared_by: list[float]


class _Site:
    """The deduplicated pages of a host or shard, built from (digest, section, blocks) tuples."""

    def __init__(
        self,
        pages: Iterable[tuple[bytes, int, list[TextBlock]]],
        min_tokens: int,
        shards: int = 1,
    ):
        pages_by_digest = {}
        for digest, *page in pages:
            # Duplicates may differ in section and class names, so pick one regardless of row order.
            if digest in pages_by_digest:
                page = min(
                    pages_by_digest[digest],
                    page,
                    key=lambda p: (p[0], pack_layout(p[1])),
                )
            pages_by_digest[digest] = page
        self.digests = sorted(pages_by_digest)
        self.min_tokens = min_tokens
        self.shards = shards
        self.sections = [pages_by_digest[digest][0] for digest in self.digests]
        self.pages = [pages_by_digest[digest][1] for digest in self.digests]

    @cached_property
    def words(self) -> TokenizedTexts:
        parts = [part for page in self.pages for block in page for part in block[:2]]
        return split_words(pa.array(parts))

    @cached_property
    def owners(self) -> np.ndarray:
        """The page index of each word."""
        page_indexes = np.repeat(
            np.arange(len(self.pages)), [2 * len(page) for page in self.pages]
        )
        return page_indexes[self.words.owners]

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of the substring that starts at each word."""
        words = self.words
        return substring_hashes(
            hash_strings(words.vocabulary)[words.codes], self.min_tokens
        )

    @cached_property
    def starts(self) -> np.ndarray:
        """The start offsets of the substrings that do not cross a page boundary."""
        return substring_starts(self.owners, self.min_tokens)

    @cached_property
    def short_hashes(self) -> np.ndarray:
        """The hash at each start offset, truncated to its leading bits."""
        low_bits = max(
            64 - SHORT_HASH_BITS - (self.shards - 1).bit_length(), _PAGE_BITS
        )
        return self.hashes[self.starts] >> low_bits << low_bits

    def per_block(
        self, sizes: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> list[list]:
        """Convert per-substring page counts to per-block page counts, grouped by page.

        ``sizes`` alternates between the word counts of each block's markup and its text.
        """
        part_ids = np.repeat(np.arange(len(sizes)), sizes)
        ends = np.cumsum([*map(len, self.pages)])
        page_counts = max_covering_counts(
            len(part_ids), starts, counts, self.min_tokens
        )
        sorted_counts = np.sort(part_ids << 32 | page_counts) & 0xFFFFFFFF
        max_uncovered = (sizes[1::2] * (1 - MIN_COVERAGE_RATIO) + 1e-9).astype(int)
        shared_by = sorted_counts[np.cumsum(sizes)[::2] + max_uncovered]
        return [page.tolist() for page in np.split(shared_by, ends[:-1])]


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 6,
    shard_pages: int = 256,
    shard_bytes: int = 8 << 20,
) -> DataFrame:
    """Return ``page_id``, ``url`` and main ``text`` for rows of ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace is collapsed and blocks are joined with a space.
    A repeated substring must span at least ``min_tokens`` words and tags. Large hosts are hash
    partitioned into shards of about ``shard_pages`` pages or ``shard_bytes`` bytes, each with its
    own suffix array. Counts are summed per host, so sharding does not affect the result. Pages
    are never skipped or truncated. The template is the content repeated by most pages of a host
    or of a section, meaning the pages with the same top-level directory and declared language.

    Null or empty HTML yields empty text. Extraction relies on markup alone when a page has no
    host, or when its host has only one distinct page. IDs may be null or duplicated: every input
    row produces one output row, but fully duplicated rows are parsed only once and count once
    towards the host's size. Other columns are ignored.
    """
    deduplicated = DeduplicatedRows(
        pages.select("page_id", "url", whole_text("html").alias("html")), "page_id"
    )
    pages = deduplicated.distinct.withColumn("host", url_host("url"))
    load = F.greatest(
        F.count("*") / shard_pages, F.sum(F.octet_length("html")) / shard_bytes
    )
    hosts = checkpoint_rows(pages.groupBy("host").agg(load.alias("load")))
    large_hosts = hosts.filter("load > 1").select(
        "host", F.ceil("load").alias("shards")
    )
    num_tasks = int(hosts.agg(F.sum("load")).first()[0] or 0) // SHARDS_PER_TASK + 1
    top_dir = F.regexp_extract(url_path("url"), "^/([^/]*)/", 1)
    pages = pages.withColumn(
        "section", F.xxhash64(top_dir, F.regexp_extract("html", _LANGUAGE_PATTERN, 1))
    )
    pages = pages.join(broadcast_if_small(large_hosts), "host", "left")
    if large_hosts.filter("host != ''").isEmpty():
        return deduplicated.restore(
            _extract_unsharded_hosts(pages, min_tokens, num_tasks)
        )
    is_sharded = F.col("shards").isNotNull() & (F.col("host") != "")
    sharded_texts = _extract_sharded_hosts(
        pages.filter(is_sharded), min_tokens, num_tasks
    )
    unsharded_texts = _extract_unsharded_hosts(
        pages.filter(~is_sharded), min_tokens, num_tasks
    )
    return deduplicated.restore(unsharded_texts.unionByName(sharded_texts))


def _extract_unsharded_hosts(
    pages: DataFrame, min_tokens: int, num_tasks: int
) -> DataFrame:
    """Extract text in a single pass for hosts that fit in one shard and pages without a host."""

    def extract_group(rows: pa.Table) -> pa.Table:
        parsed = list(
            zip(
                rows["section"].to_pylist(), map(parse_blocks, rows["html"].to_pylist())
            )
        )
        sites = [parsed] if rows["host"][0].as_py() else [[page] for page in parsed]
        texts = [
            text for site in sites for text in _extract_host_texts(site, min_tokens)
        ]
        return rows.select(_PASSTHROUGH_COLUMNS).append_column(
            "text", pa.array(texts, pa.string())
        )

    shard = F.pmod(F.xxhash64("page_id", "url", "html"), F.coalesce("shards", F.lit(1)))
    return (
        pages.withColumn("shard", shard)
        .repartition(num_tasks, "host", "shard")
        .groupBy("host", "shard")
        .applyInArrow(
            extract_group,
            pages.select(_PASSTHROUGH_COLUMNS).schema.add("text", "string"),
        )
    )


def _extract_sharded_hosts(
    pages: DataFrame, min_tokens: int, num_tasks: int
) -> DataFrame:
    """Extract text for large hosts. Duplicate pages are colocated in one shard and counted once.

    Each page is shuffled once. Later stages shuffle only counts and, finally, block indexes.
    """

    def load_site(rows: pa.Table) -> _Site:
        blocks = map(
            unpack_blocks, rows["layout"].to_pylist(), rows["texts"].to_pylist()
        )
        digests = rows["digest"].to_pylist()
        sections = rows["section"].to_pylist()
        return _Site(
            zip(digests, sections, blocks), min_tokens, rows["shards"][0].as_py()
        )

    def select_blocks(site: _Site, notes: dict, totals: np.ndarray) -> pa.Table:
        block_indexes = pa.array(
            _select_article_blocks(site, notes, totals), pa.list_(pa.int32())
        )
        return pa.table({"digest": site.digests, "kept": block_indexes})

    # Each task here runs only one of the steps, so it can handle proportionally more shards.
    parallelism = pages.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(num_tasks, max(num_tasks // len(_STEPS), 2 * parallelism))
    parsed = _partition_into_shards(pages, num_tasks)
    shards = parsed.filter("layout IS NOT NULL").drop(*_PASSTHROUGH_COLUMNS)
    layouts = shards.withColumn("texts", F.lit(None).cast("binary"))
    steps = [(step, layouts if step in _LAYOUT_STEPS else shards) for step in _STEPS]
    with Scratch(pages.sparkSession, "pages", num_tasks) as scratch:
        selections = count_across_shards(
            layouts,
            load_site,
            steps,
            select_blocks,
            "digest binary, kept array<int>",
            num_tasks,
            scratch,
        )
        selections = store(
            parsed.select(*SHARD_KEY, "digest")
            .distinct()
            .join(selections.hint("merge"), "digest")
        )
    pages_by_shard = parsed.select(
        *SHARD_KEY, *_PASSTHROUGH_COLUMNS, "digest", "texts"
    ).groupBy(SHARD_KEY)
    schema = pages.select(_PASSTHROUGH_COLUMNS).schema.add("text", "string")
    return pages_by_shard.cogroup(selections.groupBy(SHARD_KEY)).applyInArrow(
        _assemble_shard_texts, schema
    )


def _partition_into_shards(pages: DataFrame, num_tasks: int) -> DataFrame:
    """Parse the pages and write them bucketed by shard.

    Duplicates with a null layout are spread across their host's shards.
    """
    pages = pages.withColumn("lot", F.xxhash64("page_id", "url", "html"))
    schema = pages.drop("html").schema
    for name in _PARSED_COLUMNS:
        schema = schema.add(name, "binary")
    shard = F.expr("pmod(if(layout IS NULL, lot, xxhash64(digest)), shards)")
    parts = (
        pages.filter(F.pmod("lot", F.lit(SHUFFLE_ROUNDS)) == i)
        for i in range(SHUFFLE_ROUNDS)
    )
    parts = (
        part.mapInArrow(_parse_pages, schema).withColumn("shard", shard)
        for part in parts
    )
    with default_settings(pages.sparkSession, WRITE_SETTINGS):
        return write_bucketed(
            [part.drop("lot") for part in parts], SHARD_KEY, num_tasks
        )


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse each page's HTML into a digest and serialized blocks.

    Duplicate pages emit their layout only once per task, to avoid skewing a shard.
    """
    seen = set()
    for batch in batches:
        parsed = []
        columns = (batch[name].to_pylist() for name in ("host", "section", "html"))
        for host, section, html in zip(*columns):
            blocks = parse_blocks(html)
            digest = _digest(blocks, host)
            layout = pack_layout(blocks)
            dedup_key = section, xxhash.xxh3_128_digest(digest + layout)
            is_new = blocks and dedup_key not in seen
            parsed.append((digest, layout if is_new else None, pack_texts(blocks)))
            seen.add(dedup_key)
        for index, name in enumerate(_PARSED_COLUMNS):
            batch = batch.append_column(
                name, pa.array([page[index] for page in parsed], pa.binary())
            )
        yield batch.drop_columns("html")


def _assemble_shard_texts(rows: pa.Table, cuts: pa.Table) -> pa.Table:
    """Build the main text of each row in a shard from the block indexes in ``cuts``.

    Pages without blocks have no entry in ``cuts`` and get empty text.
    """
    selections = dict(zip(cuts["digest"].to_pylist(), cuts["kept"].to_pylist()))
    pages = zip(
        rows["digest"].to_pylist(), map(unpack_texts, rows["texts"].to_pylist())
    )
    texts = [
        " ".join(lines[index] for index in selections.get(digest, ()))
        for digest, lines in pages
    ]
    return rows.select(_PASSTHROUGH_COLUMNS).append_column(
        "text", pa.array(texts, pa.string())
    )


def _digest(blocks: list[TextBlock], host: str = "") -> bytes:
    lines = "".join(
        f"{block.markup}\t{block.text}\t{block.is_links}\n" for block in blocks
    )
    return xxhash.xxh3_128_digest(f"{lines}\n{host}".encode())


def _extract_host_texts(
    pages: list[tuple[int, list[TextBlock]]], min_tokens: int
) -> list[str]:
    """Return the main text of each page of one host. Pages with identical blocks count once."""
    digests = [_digest(blocks) for _, blocks in pages]
    site = _Site(
        ((digest, *page) for digest, page in zip(digests, pages) if page[1]), min_tokens
    )
    if not site.pages:
        return [""] * len(pages)
    selections = zip(
        site.digests,
        site.pages,
        _select_article_blocks(site, *count_single_shard(site, _STEPS)),
    )
    texts = {
        digest: " ".join(page[index].text for index in indexes)
        for digest, page, indexes in selections
    }
    return [texts.get(digest, "") for digest in digests]


def _count_short_hashes(site: _Site, notes: dict, totals: np.ndarray) -> HashCounts:
    """Count the pages containing each short hash. A total of one rules out a shared substring."""
    hash_page_pairs = np.sort(
        site.short_hashes | site.owners[site.starts].view(np.uint64)
    )
    keys = hash_page_pairs[is_run_start(hash_page_pairs)] >> _PAGE_BITS << _PAGE_BITS
    run_starts = np.flatnonzero(is_run_start(keys))
    return HashCounts(keys[run_starts], np.diff(run_starts, append=len(keys)))


def _count_substrings(site: _Site, notes: dict, totals: np.ndarray) -> HashCounts:
    """Count pages per host and section, both in total and for each potentially shared substring."""
    keys = np.sort(site.short_hashes)
    is_candidate = pc.is_in(
        site.short_hashes, pa.array(keys[is_run_start(keys)][totals > 1])
    )
    starts = site.starts[is_candidate.to_numpy(zero_copy_only=False)]
    substrings = Substrings(site.words.codes, site.owners, site.min_tokens, starts)
    hashes = site.hashes[substrings.examples]
    sections = np.array(site.sections, np.int64).view("u8")
    packed_pairs = np.sort(substrings.numbers << 32 | site.owners[substrings.starts])
    packed_pairs = packed_pairs[is_run_start(packed_pairs)]
    hash_counts = _build_hash_counts(
        Counter(site.sections, pages=len(site.pages)),
        notes,
        np.append(
            hashes, hashes[packed_pairs >> 32] ^ sections[packed_pairs & 0xFFFFFFFF]
        ),
        np.append(substrings.streams, np.ones_like(packed_pairs)),
    )
    lookup_keys = (
        site.hashes[starts],
        site.hashes[starts] ^ sections[site.owners[starts]],
    )
    notes["places"] = np.searchsorted(hash_counts.keys, lookup_keys).astype(np.uint32)
    notes.update(
        words=site.words.counts, gaps=np.diff(starts, prepend=0).astype(np.uint32)
    )
    return hash_counts


def _count_near_duplicates(site: _Site, notes: dict, totals: np.ndarray) -> HashCounts:
    """Record each block's page count within its host and section, and count near duplicates."""
    sizes = _named(notes, totals)
    word_counts = notes.pop("words")
    starts = notes.pop("gaps").cumsum()
    notes.update(pages=sizes["pages"], sections=sizes)
    for name, indexes in zip(("shared_by", "in_sections"), notes.pop("places")):
        notes[name] = site.per_block(word_counts, starts, totals[indexes])
    threshold = _min_page_count(TEMPLATE_THRESHOLDS, notes["pages"])
    duplicate_stats = Counter()
    for page in map(_Page, site.pages, notes["shared_by"]):
        is_near_duplicate = (
            _text_fraction_below(page, threshold) < MIN_UNIQUE_TEXT_RATIO
        )
        duplicate_stats["near copies"] += is_near_duplicate
        duplicate_stats["copied text"] += is_near_duplicate * _count_repeated_chars(
            page, threshold
        )
    return _build_hash_counts(duplicate_stats, notes)


def _count_content_path_votes(
    site: _Site, notes: dict, totals: np.ndarray
) -> HashCounts:
    """Finalize per-block page counts and count one vote per page for its best content path."""
    stats = _named(notes, totals) + notes.pop("sections")
    section_counts = notes.pop("in_sections")
    threshold = _min_page_count(TEMPLATE_THRESHOLDS, notes["pages"])
    # When most pages are near duplicates, their shared article looks like template. Pages with a
    # similar amount of repeated text keep it, while the rest still have the real template removed.
    mostly_duplicates = 2 * stats["near copies"] > notes["pages"]
    min_repeated_chars = (
        MIN_COVERAGE_RATIO * stats["copied text"] / stats["near copies"]
        if mostly_duplicates
        else np.inf
    )
    votes = Counter()
    for index, (section, counts) in enumerate(zip(site.sections, section_counts)):
        page = _Page(site.pages[index], notes["shared_by"][index])
        is_near_duplicate = (
            mostly_duplicates
            and _text_fraction_below(page, threshold) < MIN_UNIQUE_TEXT_RATIO
        )
        if (
            is_near_duplicate
            or _count_repeated_chars(page, threshold) >= min_repeated_chars
        ):
            page = _Page(page.blocks, [1] * len(page.blocks))
        else:
            page = _apply_section_template(page, counts, stats[section], notes["pages"])
        notes["shared_by"][index] = page.shared_by
        scores = _score_containers(page, threshold)
        # Emit every candidate path so that its total includes votes from other shards.
        votes.update({container.path: 0 for container in scores})
        votes[max(scores, key=scores.get).path] += 1
    return _build_hash_counts(votes, notes)


def _count_container_blocks(site: _Site, notes: dict, totals: np.ndarray) -> HashCounts:
    """Find each page's core block, and count total and repeated blocks per container path.

    Only pages with a unique core block contribute to the counts.
    """
    votes = _named(notes, totals)
    threshold = _min_page_count(TEMPLATE_THRESHOLDS, notes["pages"])
    block_counts, notes["cores"] = Counter(), []
    for page in map(_Page, site.pages, notes["shared_by"]):
        scores = _score_containers(page, threshold)
        container = max(
            scores, key=lambda element: scores[element] * (1 + votes[element.path])
        )
        notes["cores"].append(
            core_index := _find_core_block(page, container, threshold)
        )
        # Other pages add zero, but must still emit their container paths to receive the totals.
        has_unique_core = page.shared_by[core_index] == 1
        for block, shared_by in zip(*page):
            block_counts["seen", block.element.box.path] += has_unique_core
            block_counts["repeated", block.element.box.path] += (
                has_unique_core and shared_by > 1
            )
    return _build_hash_counts(block_counts, notes)


# These steps need only the length of each block's text, not its content.
_LAYOUT_STEPS = (
    _count_near_duplicates,
    _count_content_path_votes,
    _count_container_blocks,
)
_STEPS = (_count_short_hashes, _count_substrings, *_LAYOUT_STEPS)


def _select_article_blocks(
    site: _Site, notes: dict, totals: np.ndarray
) -> list[list[int]]:
    """Return the block indexes of each page's main text, after all counting steps have run."""
    block_counts = _named(notes, totals)
    repeat_rates = {
        path: block_counts["repeated", path] / count
        for (kind, path), count in block_counts.items()
        if kind == "seen" and count >= ARTICLE_THRESHOLDS[0]
    }
    selections = []
    for page, core_index in zip(
        map(_Page, site.pages, notes["shared_by"]), notes["cores"]
    ):
        thresholds = (
            ARTICLE_THRESHOLDS
            if page.blocks[core_index].element.article
            else TEMPLATE_THRESHOLDS
        )
        min_pages = _min_page_count(thresholds, notes["pages"])
        is_boilerplate = _flag_boilerplate(page, core_index, repeat_rates, min_pages)
        article_range = _find_article_range(
            page, core_index, is_boilerplate, _find_headline(page, min_pages)
        )
        selections.append(
            [index for index in article_range if not is_boilerplate[index]]
        )
    return selections


def _build_hash_counts(
    named: Counter,
    notes: dict,
    hashes: np.ndarray | tuple = (),
    counts: np.ndarray | tuple = (),
) -> HashCounts:
    """Sum named counters and hash counts by hash key, recording each name's index in ``notes``."""
    name_hashes = np.array(
        [xxhash.xxh3_64_intdigest(repr(name).encode()) for name in named], np.uint64
    )
    keys, indexes = np.unique(
        np.append(name_hashes, np.asarray(hashes, np.uint64)), return_inverse=True
    )
    notes["names"] = dict(zip(named, indexes[: len(name_hashes)].tolist()))
    return HashCounts(
        keys,
        np.bincount(indexes, np.append([*named.values()], counts)).astype(np.int64),
    )


def _named(notes: dict, totals: np.ndarray) -> Counter:
    return Counter({name: int(totals[index]) for name, index in notes["names"].items()})


def _min_page_count(thresholds: tuple[int, float], pages: int) -> float:
    return max(thresholds[0], thresholds[1] * pages)


def _apply_section_template(
    page: _Page, section_counts: list[int], section_size: int, host: int
) -> _Page:
    """Scale the page counts of section template blocks up to a host with ``host`` pages."""
    section_threshold = _min_page_count(SECTION_THRESHOLDS, section_size)
    host_threshold = _min_page_count(TEMPLATE_THRESHOLDS, host)
    counts = [
        (
            max(shared_by, count * host / section_size)
            if count >= section_threshold
            else shared_by
        )
        for shared_by, count in zip(page.shared_by, section_counts)
    ]
    headline_counts = [
        count
        for block, shared_by, count in zip(*page, counts)
        if block.element.tag == "h1" and shared_by < host_threshold
    ]
    # A section that repeats the page's headline or nearly all its text contains versions of the
    # same article, so the counts are left unscaled.
    scaled_page = _Page(page.blocks, counts)
    is_headline_repeated = min(headline_counts, default=0) >= host_threshold
    return (
        page
        if is_headline_repeated
        or _text_fraction_below(scaled_page, host_threshold) < MIN_UNIQUE_TEXT_RATIO
        else scaled_page
    )


def _count_repeated_chars(page: _Page, pages: float) -> int:
    """Return the total text length of the blocks that appear on at least ``pages`` pages."""
    return sum(len(block.text) for block, shared_by in zip(*page) if shared_by >= pages)


def _text_fraction_below(page: _Page, pages: float) -> float:
    """Return the fraction of the page's text that appears on fewer than ``pages`` pages."""
    rare_chars = sum(
        len(block.text) for block, shared_by in zip(*page) if shared_by < pages
    )
    return rare_chars / sum(len(block.text) for block in page.blocks)


def _find_headline(page: _Page, template_threshold: float) -> int | None:
    """Return the index of the first ``h1`` in an article, else of the first non-template one."""
    headings = [
        (block.element.article is None, index)
        for index, (block, shared_by) in enumerate(zip(*page))
        if block.element.tag == "h1"
        and (block.element.article or shared_by < template_threshold)
    ]
    return min(headings)[1] if headings else None


def _score_containers(page: _Page, template_threshold: float) -> dict[Element, float]:
    """Score each container by its unique text, down-weighting text further from the headline."""
    headline_index = _find_headline(page, template_threshold)
    article = (
        None if headline_index is None else page.blocks[headline_index].element.article
    )
    scores = defaultdict(float)
    ranks = {}
    base_weight = 1
    for index, (block, shared_by) in enumerate(zip(*page)):
        element = block.element
        if article and element.article is not article:
            continue
        if shared_by >= template_threshold or block.is_links:
            weight = 1e-9
            # Once the template or a menu resumes, later text is more likely to be comments.
            base_weight = (
                0.2 if len(ranks) and index > (headline_index or 0) + 1 else base_weight
            )
        elif index < (headline_index or 0):
            weight = 0.1
        else:
            weight = base_weight / ranks.setdefault(element.container, len(ranks) + 1)
        weight *= (1 if shared_by == 1 else 0.3) * (4 if element.in_main else 1)
        scores[element.holder] += weight * len(block.text)
    return scores


def _find_core_block(page: _Page, container: Element, template_threshold: float) -> int:
    """Return the index of the container's longest block, preferring non-template blocks."""
    return max(
        (shared_by < template_threshold, len(block.text), index)
        for index, (block, shared_by) in enumerate(zip(*page))
        if block.element.holder is container
    )[2]


def _flag_boilerplate(
    page: _Page,
    core_index: int,
    repeat_rates: dict[int, float],
    template_threshold: float,
) -> list[bool]:
    """Flag each block that is template, links, a rotating ad or part of a widget."""
    core_element = page.blocks[core_index].element
    is_boilerplate = []
    repeated_flags = [
        shared_by > page.shared_by[core_index] for shared_by in page.shared_by
    ]
    for block, shared_by, is_repeated in zip(*page, repeated_flags):
        box = block.element.box
        if block.element.tag == "h1":
            is_noise = False
        elif box.spans(core_index) or box.path == core_element.box.path:
            is_noise = block.is_links and not core_element.article
        else:
            rate = repeat_rates.get(box.path, is_repeated)
            is_noise = block.is_links or rate >= (
                0.5 if is_repeated else ARTICLE_THRESHOLDS[1]
            )
        is_boilerplate.append(is_noise or shared_by >= template_threshold)

    # A widget, such as a comment thread, consists of nested containers that follow a repeated
    # heading or have their own links. Exclude it from the article even if its text is unique.
    start = core_index + 1
    while start < len(is_boilerplate):
        box = page.blocks[start].element.box
        while not box.spans(core_index) and not box.parent.box.spans(core_index):
            box = box.parent.box
        stop = start + 1 if box.spans(core_index) else box.last + 1
        nested_blocks = [
            block for block in page.blocks[start:stop] if block.element.box is not box
        ]
        link_boxes = {block.element.box for block in nested_blocks if block.is_links}
        has_repeated_heading = (
            repeated_flags[start] and len(page.blocks[start].text) <= HEADING_CHARS
        )
        if 2 * len(nested_blocks) >= stop - start and (
            has_repeated_heading or len(link_boxes) > 1
        ):
            is_boilerplate[start:stop] = [True] * (stop - start)
        start = stop
    return is_boilerplate


def _find_article_range(
    page: _Page, core_index: int, is_boilerplate: list[bool], headline_index: int | None
) -> list[int]:
    """Return the block indexes from the start of the article to its end."""
    elements = [block.element for block in page.blocks]
    article = elements[core_index].article
    container = elements[core_index].holder
    has_headline = headline_index is not None and headline_index <= core_index
    if article:
        prepend_headline = (
            has_headline
            and headline_index < article.first
            and elements[headline_index].in_main
        )
        return [headline_index] * prepend_headline + list(
            range(article.first, article.last + 1)
        )

    # An article may span containers with the same path, but table cells are separate columns.
    scope = (
        container
        if has_headline or container.tag == "td"
        else container.parent or container
    )
    while has_headline and not scope.spans(headline_index):
        scope = scope.parent
    same_path_indexes = [
        index
        for index in range(scope.first, scope.last + 1)
        if elements[index].holder.path == container.path and not is_boilerplate[index]
    ]
    first = min(
        container.first,
        headline_index if has_headline else core_index,
        *same_path_indexes,
    )
    last = max(container.last, core_index, *same_path_indexes)
    # Extend to the next boilerplate block, within the common ancestor of headline and core block.
    while has_headline and last < scope.last and not is_boilerplate[last + 1]:
        last += 1
    return list(range(first, last + 1))
