"""Extract the main text of web pages using per-host wrapper induction.

Each page is reduced to its *shape*, the tree expression inferred from that page alone. Pages with
the same shape are aggregated into per-slot statistics, and a host's shapes are aligned to build its
wrapper. Matching a shape against the wrapper assigns each node (element or slot) a location, stored
as ``place``. Host-wide statistics per location then determine which slots contain the article.
"""

import json
from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    md5,
    pmod,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from demandloom.llm import expressions, html_tokens
from demandloom.llm.batches import struct_array, make_text_udf
from demandloom.llm.columns import utf8_bytes
from demandloom.llm.expressions import SlotStats, Term
from demandloom.llm.groups import add_group_aggregates
from demandloom.llm.html_tokens import (
    HEADING_TAGS,
    LINKS_LABEL,
    PROSE_TAGS,
    get_tag_name,
)
from demandloom.llm.scratch import ScratchSpace
from demandloom.operators.joins import lookup_join

_CONTAINER_TAGS = frozenset(
    "article body center div form html main section table tbody td tr".split()
)
_LIST_AND_TABLE_TAGS = frozenset("dl figure ol table ul".split())

_MIN_TEMPLATE_PAGES = 3
_TEMPLATE_WEIGHT = 0.01
_DOMINANT_SHARE = 0.7
# Partitions per host in each alignment round. Each round merges the previous round's results.
_ALIGNMENT_PARTITION_COUNTS = (1024, 32, 1)
_ALIGNED_SCHEMA = "host string, order long, shape string"
_PARSED_PAGE_SCHEMA = (
    "struct<shape: string, blocks: array<struct<slot: int, text: string>>>"
)
_BLOCKS_ARROW_TYPE = pa.list_(pa.struct({"slot": pa.int32(), "text": pa.string()}))
_NODE_LOCATIONS_SCHEMA = "array<struct<place: long, repeats: boolean, holds_main: boolean, own: array<long>>>"
_NODE_LOCATIONS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "place": pa.int64(),
            "repeats": pa.bool_(),
            "holds_main": pa.bool_(),
            "own": pa.list_(pa.int64()),
        }
    )
)


def extract_main_text(pages: DataFrame, max_slots: int = 2000) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, the main ``text`` and ``n_chars`` for every row.

    A host's wrapper is capped at ``max_slots`` slots. Nodes that do not fit are matched across
    pages by their label path and their occurrence index within that path. In both cases, a slot's
    statistics cover all pages of the host that populate it. Plain containers nested 80 or more
    levels deep are merged into their parent, as described in ``html_tokens.parse``.

    A slot is template text if at least three distinct pages populate it and its text is identical
    on all of them. Containers with only template text are removed, but template headings, prose,
    lists and tables within the article are kept. If two candidate articles tie, the first is used.

    Null, empty or boilerplate-only HTML yields empty text. Pages with a null or unparseable URL
    are grouped under the empty host. Duplicate rows and null IDs are processed like any other row.
    Extra columns are ignored, and empty input yields empty output.
    """
    scratch = ScratchSpace(pages.sparkSession)
    parsed = scratch.store(_parsed(pages))
    shapes = scratch.store(_aggregate_shapes(parsed))
    wrappers = scratch.store(_build_wrappers(shapes, max_slots))
    node_locations = scratch.store(_locate_shape_nodes(shapes, wrappers))
    select_slots_udf = make_text_udf(_select_main_slots, "array<int>")
    main_slots = shapes.join(
        _aggregate_host_stats(node_locations), ["host", "shape_id"]
    ).select(
        "host",
        "shape_id",
        select_slots_udf(utf8_bytes("shape"), "figures").alias("main"),
    )
    main_slots = scratch.store(main_slots)
    scratch.keep_only(parsed, main_slots)
    main_blocks = F.filter(
        "blocks", lambda block: array_contains("main", block["slot"])
    )
    texts = lookup_join(
        parsed, main_slots, ["host", "shape_id"], "page_id", "left"
    ).select(
        "page_id", "url", "host", array_join(main_blocks["text"], " ").alias("text")
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def infer_wrappers(pages: DataFrame, max_slots: int = 2000) -> DataFrame:
    """Return the ``wrapper`` of each ``host`` that has text, as JSON for ``expressions.from_json``.

    The wrapper generalises the shapes that fit within ``max_slots`` and has no slot statistics.
    """
    return _build_wrappers(
        _aggregate_shapes(ScratchSpace(pages.sparkSession).store(_parsed(pages))),
        max_slots,
    )


def _parsed(pages: DataFrame) -> DataFrame:
    host = lower(regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    page = make_text_udf(_parse_page_batch, _PARSED_PAGE_SCHEMA)(
        utf8_bytes("html")
    ).alias("page")
    parsed = pages.select("page_id", "url", coalesce(host, lit("")).alias("host"), page)
    return parsed.select(
        "page_id", "url", "host", md5("page.shape").alias("shape_id"), "page.*"
    )


def _aggregate_shapes(parsed: DataFrame) -> DataFrame:
    """Return each host's distinct shapes that have text, with slot statistics in ``evidence``."""
    slot_ids = array_distinct("blocks.slot")
    page_hash = xxhash64("blocks").alias("page")
    page_slots = parsed.select("host", "shape_id", "blocks", page_hash).withColumn(
        "slot", explode(slot_ids)
    )
    slot_blocks = F.filter("blocks", lambda block: block["slot"] == col("slot"))
    metrics = {"chars": length("fill"), "digest": F.hash("fill")}
    page_slots = page_slots.withColumn(
        "fill", array_join(slot_blocks["text"], " ")
    ).withColumns(metrics)
    # Deduplicate so that identical pages count only once in the statistics.
    page_slots = page_slots.select(
        "host", "shape_id", "slot", "page", *metrics
    ).distinct()
    aggregates = F.count("*"), F.sum("chars"), F.min("digest"), F.max("digest")
    slot_stats = page_slots.groupBy("host", "shape_id", "slot").agg(
        array(*aggregates).alias("figures")
    )
    sorted_stats = sort_array(collect_list(struct("slot", "figures")))["figures"]
    evidence = slot_stats.groupBy("host", "shape_id").agg(
        to_json(sorted_stats).alias("evidence")
    )
    shapes = parsed.select("host", "shape_id", "shape").distinct()
    return shapes.join(evidence, ["host", "shape_id"])


def _build_wrappers(shapes: DataFrame, max_slots: int) -> DataFrame:
    """Align each host's shapes in a deterministic order, independent of input partitioning."""
    aligned = shapes.select("host", xxhash64("shape_id").alias("order"), "shape")
    for num_partitions in _ALIGNMENT_PARTITION_COUNTS:
        partitioned = aligned.withColumn(
            "part", pmod("order", lit(num_partitions))
        ).repartition("host", "part")
        aligned = partitioned.sortWithinPartitions("host", "part", "order").mapInArrow(
            partial(_align_partition, max_slots), _ALIGNED_SCHEMA
        )
    return aligned.select("host", col("shape").alias("wrapper"))


def _locate_shape_nodes(shapes: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Return one row per shape node (``part``) with its location (``place``) and statistics."""
    locate_udf = make_text_udf(_locate_nodes_batch, _NODE_LOCATIONS_SCHEMA)
    located = lookup_join(shapes, wrappers, ["host"], "shape_id").select(
        "host",
        "shape_id",
        locate_udf(utf8_bytes("wrapper"), "shape", "evidence").alias("parts"),
    )
    nodes = located.select(
        "host", "shape_id", posexplode("parts").alias("part", "placed")
    )
    return nodes.select("host", "shape_id", "part", "placed.*")


def _aggregate_host_stats(node_locations: DataFrame) -> DataFrame:
    """For each shape, collect the host-wide statistics at each node's location into ``figures``."""
    agg_funcs = F.sum, F.sum, F.min, F.max
    with_host_stats = add_group_aggregates(
        node_locations,
        ["host", "place"],
        "shape_id",
        ever_repeats=F.max("repeats"),
        ever_holds_main=F.max("holds_main"),
        evidence=array(
            *(agg_func(col("own")[i]) for i, agg_func in enumerate(agg_funcs))
        ),
    )
    node_stats = collect_list(
        struct("part", "ever_repeats", "ever_holds_main", "evidence")
    )
    return with_host_stats.groupBy("host", "shape_id").agg(
        to_json(sort_array(node_stats)).alias("figures")
    )


def _parse_page_batch(pages: pa.Array) -> pa.Array:
    shapes, blocks = [], []
    for html in pages.to_pylist():
        tree, texts = html_tokens.parse(html.decode(errors="replace"))
        shape = expressions.of_page(tree)
        slot_by_block = {
            i: slot_id
            for slot_id, slot in enumerate(expressions.slots(shape))
            for i in slot.marks
        }
        shapes.append(expressions.to_json(shape))
        blocks.append([(slot_by_block[i], text) for i, text in enumerate(texts)])
    return struct_array(
        shape=pa.array(shapes), blocks=pa.array(blocks, _BLOCKS_ARROW_TYPE)
    )


def _align_partition(
    max_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge each group's expressions incrementally, keeping only the current wrapper in memory."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for (host, partition_id), group_rows in groupby(rows, itemgetter("host", "part")):
        terms = (expressions.from_json(row["shape"]) for row in group_rows)
        wrapper = next(terms)
        for term in terms:
            candidate = expressions.generalise(wrapper, term)
            if sum(1 for _ in expressions.slots(candidate)) <= max_slots:
                wrapper = candidate
        row = {
            "host": host,
            "order": partition_id,
            "shape": expressions.to_json(wrapper),
        }
        yield pa.RecordBatch.from_pylist([row])


def _locate_nodes_batch(
    wrappers: pa.Array, shapes: pa.Array, evidence: pa.Array
) -> pa.Array:
    locations = []
    rows = zip(wrappers.to_pylist(), shapes.to_pylist(), evidence.to_pylist())
    for wrapper_json, group_rows in groupby(rows, itemgetter(0)):
        wrapper = _number_nodes(expressions.from_json(wrapper_json), count())
        for _, shape, stats_json in group_rows:
            page = expressions.from_json(
                shape, evidence=map(SlotStats._make, json.loads(stats_json))
            )
            locations.append(list(_places(wrapper, _number_nodes(page, count()))))
    return pa.array(locations, _NODE_LOCATIONS_ARROW_TYPE)


def _number_nodes(term: Term, node_ids: Iterator[int]) -> Term:
    """Append a sequential ID to each node's marks, in ``_iter_nodes`` order."""
    marks = () if expressions.is_group(term) else (*term.marks, next(node_ids))
    return term._replace(
        marks=marks,
        children=[_number_nodes(child, node_ids) for child in term.children],
    )


def _iter_nodes(
    term: Term, path_hash: int = 0, repeats: bool = False
) -> Iterator[tuple[Term, int, bool]]:
    """Yield each element and slot, its label path hash, and whether it or its group repeats."""
    repeats = repeats or term.repeated
    if not expressions.is_group(term):
        path_hash = xxhash.xxh64_intdigest(term.label.encode(), path_hash)
        yield term, path_hash, repeats
        repeats = False
    for child in term.children:
        yield from _iter_nodes(child, path_hash, repeats)


def _places(wrapper: Term, page: Term) -> Iterator[tuple]:
    """Locate each node by its wrapper ID, or else by a negative hash of its path and occurrence."""
    merged_marks = (
        node.marks for node, _, _ in _iter_nodes(expressions.generalise(wrapper, page))
    )
    wrapper_ids = {marks[1]: marks[0] for marks in merged_marks if len(marks) == 2}
    occurrences = Counter()
    for node, path_hash, repeats in _iter_nodes(page):
        occurrences[path_hash] += 1
        fallback_id = ~(
            xxhash.xxh64_intdigest(b"%d" % occurrences[path_hash], path_hash) >> 1
        )
        yield wrapper_ids.get(
            node.marks[0], fallback_id
        ), repeats, _contains_main_content(node), node.evidence


def _select_main_slots(shapes: pa.Array, figures: pa.Array) -> pa.Array:
    main_slots = []
    for shape, stats_json in zip(shapes.to_pylist(), figures.to_pylist()):
        page = _number_nodes(expressions.from_json(shape, marks=zip(count())), count())
        region = _remove_boilerplate(page, json.loads(stats_json))
        main_slots.append(
            _extract_article_marks(_narrow_to_main_element(region)) if region else []
        )
    return pa.array(main_slots, pa.list_(pa.int32()))


def _remove_boilerplate(page: Term, figures: list[dict]) -> Term | None:
    """Attach host statistics to a numbered shape and prune containers labelled as boilerplate.

    A container with an ambiguous label is kept if it holds most of the variable text.
    """
    ambiguous_ids: list[int] = []
    allowed_ids: set[int] = set()

    def prune(term: Term, in_article: bool = False) -> Term | None:
        if not expressions.is_group(term):
            *marks, node_id = term.marks
            stats = figures[node_id]
            term = term._replace(repeated=stats["ever_repeats"], marks=marks)
            if not term.children:
                return term._replace(evidence=SlotStats(*stats["evidence"]))
            markers = html_tokens.find_boilerplate_markers(term.label) - (
                {"header"} if in_article else set()
            )
            if markers and not stats["ever_holds_main"] and node_id not in allowed_ids:
                if node_id not in ambiguous_ids and html_tokens.is_ambiguous_container(
                    term.label
                ):
                    ambiguous_ids.append(node_id)
                return None
        in_article = in_article or get_tag_name(term.label) == "article"
        children = [
            pruned_child
            for child in term.children
            if (pruned_child := prune(child, in_article))
        ]
        return term._replace(children=children) if children else None

    pruned = prune(page)
    for node_id in ambiguous_ids:
        allowed_ids.add(node_id)
        num_ambiguous = len(ambiguous_ids)
        candidate = prune(page)
        old_weight = _body_weight(pruned)
        new_weight = _body_weight(candidate)
        has_nested_ambiguity = (
            new_weight == old_weight and len(ambiguous_ids) > num_ambiguous
        )
        if (
            has_nested_ambiguity
            or new_weight - old_weight > _DOMINANT_SHARE * new_weight
        ):
            pruned = candidate
        else:
            allowed_ids.remove(node_id)
    return pruned


def _contains_main_content(term: Term) -> bool:
    """Return whether the term contains a ``main`` element or an article with an ``h1``.

    Some sites wrap the whole page in a form, or in a container named after its sidebar.
    """
    is_titled_article = get_tag_name(term.label) == "article" and _has(term, "h1")
    return is_titled_article or any(
        get_tag_name(child.label) == "main" or _contains_main_content(child)
        for child in term.children
    )


def _has(term: Term, *tags: str) -> bool:
    return get_tag_name(term.label) in tags or any(
        _has(child, *tags) for child in term.children
    )


def _is_template(slot: Term) -> bool:
    num_pages, _, min_hash, max_hash = slot.evidence
    return num_pages >= _MIN_TEMPLATE_PAGES and min_hash == max_hash


def _text_weight(term: Term) -> float:
    """Return a term's mean text length per page, excluding links and discounting template text."""
    if term.children:
        return sum(map(_text_weight, term.children))
    return _mean_chars(term) * (_TEMPLATE_WEIGHT if _is_template(term) else 1)


def _body_weight(term: Term | None) -> float:
    if term is None or get_tag_name(term.label) in HEADING_TAGS:
        return 0.0
    return (
        sum(map(_body_weight, term.children)) if term.children else _text_weight(term)
    )


def _mean_chars(slot: Term) -> float:
    return (
        0.0 if slot.label == LINKS_LABEL else slot.evidence.chars / slot.evidence.pages
    )


def _is_variable_text(term: Term) -> bool:
    if term.children:
        return any(map(_is_variable_text, term.children))
    return term.label != LINKS_LABEL and not _is_template(term)


def _flatten_groups(term: Term) -> Iterator[Term]:
    for child in term.children:
        yield from _flatten_groups(child) if expressions.is_group(child) else [child]


def _narrow_to_main_element(region: Term) -> Term:
    """Descend to the element with most of the text, without dropping a sibling title or lead."""
    while get_tag_name(region.label) != "article":
        semantic_nodes = [
            child
            for child in region.children
            if _has(child, "article", "main") and _text_weight(child)
        ]
        candidate = max(semantic_nodes or region.children, key=_text_weight)
        is_container = (
            get_tag_name(candidate.label) in _CONTAINER_TAGS and not candidate.repeated
        )
        has_direct_prose = any(
            get_tag_name(child.label) == "h1"
            or get_tag_name(child.label) in PROSE_TAGS
            and _is_variable_text(child)
            for child in _flatten_groups(region)
        )
        is_dominant = _text_weight(candidate) >= _DOMINANT_SHARE * _text_weight(region)
        if not (
            semantic_nodes or is_container and is_dominant and not has_direct_prose
        ):
            break
        region = candidate
    return region


def _extract_article_marks(region: Term) -> list[int]:
    longest_slot = max(expressions.slots(region), key=_mean_chars)
    if longest_slot.label == LINKS_LABEL:
        return []
    # If even the longest slot is constant, the host's pages are versions of the same article.
    if _is_template(longest_slot):
        region = _with_single_page_evidence(region)
    content_slots = _iter_content_slots(
        region, in_article=get_tag_name(region.label) == "article"
    )
    return [mark for slot in content_slots for mark in slot.marks]


def _with_single_page_evidence(term: Term) -> Term:
    evidence = term.evidence and term.evidence._replace(pages=1)
    return term._replace(
        evidence=evidence, children=list(map(_with_single_page_evidence, term.children))
    )


def _iter_content_slots(
    container: Term,
    in_article: bool,
    has_text_before: bool = False,
    has_text_after: bool = False,
) -> Iterator[Term]:
    """Yield a container's variable slots and any prose, lists and tables between them.

    ``has_text_before`` and ``has_text_after`` indicate variable text before and after the
    container. Template text within the span of variable text is kept. Outside that span, only an
    ``article`` element keeps its prose, along with any lists and tables whose links vary.
    """
    children = list(_flatten_groups(container))
    variable_indices = [
        i for i, child in enumerate(children) if _is_variable_text(child)
    ]
    for i, child in enumerate(children):
        before = has_text_before or i > variable_indices[0]
        after = has_text_after or i < variable_indices[-1]
        tag = get_tag_name(child.label)
        slots = list(expressions.slots(child))
        in_text_span = _is_variable_text(child) or before and after
        if tag in PROSE_TAGS:
            yield from slots if in_text_span or in_article else ()
        elif tag in _LIST_AND_TABLE_TAGS and not _has(child, "p", *HEADING_TAGS):
            has_variable_slots = not all(map(_is_template, slots))
            yield from (
                slots if in_text_span or in_article and has_variable_slots else ()
            )
        elif _is_variable_text(child):
            yield from (
                _iter_content_slots(child, in_article, before, after)
                if slots
                else [child]
            )
