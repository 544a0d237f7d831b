"""Main text extraction from web pages using tag path ratios.

An article's blocks share a few tag paths from the root, and those paths have a lot of text and
punctuation per node. Both ratios are aggregated per path and smoothed over the path tree, so that
headings, lists and quotations inherit the scores of adjacent prose while other page regions do not.
The ratios are then combined into one score, and paths close to the page's maximum count as content.

Pages are processed independently, so there is no shuffle and skew across hosts has no effect.
"""

import math
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    arrow_udf,
    greatest,
    length,
    lit,
    make_valid_utf8,
    sqrt,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyhouse.llm.markup import HEADINGS, TEXT_TAGS, Element, ParsedPage
from tallyhouse.llm.tables import with_struct_fields

# Tags, and keywords in class, id, role or itemprop attributes, that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline "
    "comment comments complementary consent contentinfo cookie cookies copyright discussion "
    "footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo recommended related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar topbar widget".split()
)
# Tags and keywords that indicate the article itself, whose header contains the headline.
ARTICLE_WORDS = frozenset("article entry post story".split())
ARTICLE_TAGS = frozenset(["article", "main"])

_WORD_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Names such as ``tag-social`` describe an element's topic or surroundings rather than its role.
_MODIFIER_RE = re.compile(r"(?<![^\s_-])(?:category|has|no|tag|with|without)[-_]\S*")
# Headings of comment and related-article sections, in English, German, French and Spanish.
_TRAILING_SECTION_RE = re.compile(
    r"""[\W\d]*+(?:
        (?:no\ |readers?['’]?\ |user\ )?comments? | replies | (?<=\d\ )(?:reply|responses?)
      | (?:add|leave|post)\ a\ (?:comment|reply) | related\ (?:articles|posts|stories)
      | (?:leser)?kommentare? | commentaires? | comentarios?
    )[\W\d]*+""",
    re.IGNORECASE | re.VERBOSE,
)
# Latin, Arabic, Devanagari and East Asian punctuation that ends a sentence or a clause.
_PUNCTUATION = ".,;:!?،؟।。、，；：！？"

# Smoothing weights, the fraction of a ratio propagated across one edge of the path tree: within a
# text, between article sections, and between page regions.
_SAME_TEXT = 1.0
_SAME_ARTICLE = 0.6
_OTHER_REGION = 0.25
# A path's base weight at any distance from the headline, and the multiplier inside an article.
_FAR_FROM_HEADLINE, _IN_ARTICLE = 0.05, 4.0
# Add one punctuation pseudo-count per this many characters so unpunctuated text still scores.
_CHARS_PER_PUNCTUATION_MARK = 100

_PAGE_METRICS_SCHEMA = """
    blocks array<struct<text: string, path: int>>,
    paths array<struct<
        parent: int, step: string, nodes: int, chars: long, link_chars: long, marks: long,
        length_ratio: double, punctuation_ratio: double>>
"""


def extract_main_text(
    pages: DataFrame, threshold: float = 0.5, max_link_density: float = 0.6
) -> DataFrame:
    """Replace ``html`` with its main ``text``, one block per line, and add ``n_chars``.

    A path is content if it scores at least ``threshold`` times the page's maximum, and at most
    ``max_link_density`` of its text is in links. Tied paths are all kept, along with all their
    blocks regardless of length. Pages that are null, empty or have no article produce empty text.
    Existing ``text`` and ``n_chars`` columns are overwritten. Duplicate rows and nulls in other
    columns are preserved.
    """

    def score_path(path: Column) -> Column:
        is_prose = path["link_chars"] <= max_link_density * path["chars"]
        score = sqrt(path["length_ratio"] * path["punctuation_ratio"])
        return when((path["nodes"] > 0) & is_prose & (score > 0), score)

    def extract_text(page: Column) -> Column:
        def join_content(max_score: Column) -> Column:
            content = F.filter(
                page["blocks"],
                lambda block: score_path(page["paths"][block["path"]])
                >= threshold * max_score,
            )
            return array_join(content["text"], "\n")

        return aggregate(
            page["paths"],
            lit(0.0),
            lambda acc, x: greatest(acc, score_path(x)),
            join_content,
        )

    # Bind the metrics through a single-element array so that each page is parsed only once.
    text = transform(array(_page_metrics_column()), extract_text)[0]
    extracted = pages.withColumn("text", text).drop("html")
    return extracted.withColumn("n_chars", length("text").cast("long"))


def with_tag_paths(pages: DataFrame) -> DataFrame:
    """Add each page's ``blocks`` and ``paths``, for debugging why a block was kept or dropped.

    Each path holds its last segment (``step``), its ``parent`` index and its two smoothed ratios.
    """
    return with_struct_fields(pages, _page_metrics_column())


@dataclass
class _Path:
    """A node in the tag path tree, with ``up`` and ``down`` smoothing weights and block metrics."""

    parent: int
    step: str
    up: float = 0.0
    down: float = 0.0
    is_furniture: bool = False
    in_article: bool = False
    in_story: bool = False
    nodes: int = 0
    chars: int = 0
    link_chars: int = 0
    marks: int = 0
    length_ratio: float = 0.0
    punctuation_ratio: float = 0.0


def _page_metrics_column() -> Column:
    return_type = to_arrow_type(StructType.fromDDL(_PAGE_METRICS_SCHEMA))

    @arrow_udf(_PAGE_METRICS_SCHEMA)
    def compute_metrics(pages: pa.Array) -> pa.Array:
        parsed_pages = (
            ParsedPage(page.as_py() or "", _has_boilerplate_name) for page in pages
        )
        return pa.array(list(map(_compute_page_metrics, parsed_pages)), return_type)

    return compute_metrics.asNondeterministic()(make_valid_utf8("html"))


def _compute_page_metrics(page: ParsedPage) -> dict:
    paths, path_ids = _paths(page)
    containers: list[set[int]] = [set() for _ in paths]
    for element, text, link_chars in page.blocks:
        path = paths[path_ids[element]]
        path.nodes += 1
        path.chars += len(text)
        path.link_chars += link_chars
        path.marks += sum(map(text.count, _PUNCTUATION))
        containers[path_ids[element]].add(page.elements[element].parent)

    seed_elements = _find_headline_and_lead(
        page, [paths[path_id] for path_id in path_ids]
    )
    seeds = [path_ids[element] for element in seed_elements]
    proximities = _smooth_scores(
        paths, [seeds.count(path_id) for path_id in range(len(paths))]
    )
    length_scores, punct_scores = [], []
    for path, proximity, path_containers in zip(paths, proximities, containers):
        # Down-weight text that is spread over many containers, such as comments and teasers.
        dispersion = math.sqrt(path.nodes * len(path_containers))
        weight = (_FAR_FROM_HEADLINE + proximity) * (
            _IN_ARTICLE if path.in_article else 1
        )
        is_candidate = path.nodes and not path.is_furniture
        scale = (
            weight * (1 - path.link_chars / path.chars) / dispersion
            if is_candidate
            else 0.0
        )
        length_scores.append(scale * path.chars)
        punct_scores.append(
            scale * (path.marks + path.chars / _CHARS_PER_PUNCTUATION_MARK)
        )

    for name, raw_scores in (
        ("length_ratio", length_scores),
        ("punctuation_ratio", punct_scores),
    ):
        ratios = _smooth_scores(paths, raw_scores)
        for heading, prose_ratio in _score_heading_paths(
            page, paths, path_ids, ratios
        ).items():
            if heading not in seeds:
                ratios[heading] = min(ratios[heading], prose_ratio)
        if seeds:
            # The headline is often outside the body's region, so score it no lower than the lead.
            ratios[seeds[0]] = max(ratios[seed] for seed in seeds)
        for path, ratio in zip(paths, ratios):
            setattr(path, name, ratio)
    blocks = [
        {"text": text, "path": path_ids[element]} for element, text, _ in page.blocks
    ]
    return {"blocks": blocks, "paths": list(map(vars, paths))}


def _paths(page: ParsedPage) -> tuple[list[_Path], list[int]]:
    """Return the page's tag paths, parents first, and the path index of each element.

    A path segment is a tag plus its classes. Regions with no class are distinguished by position;
    regions with the same class share a path regardless of how few blocks each contains.
    """
    block_counts = [0] * len(page.elements)
    char_counts = [0] * len(page.elements)
    for element, text, link_chars in page.blocks:
        block_counts[element] += 1
        char_counts[element] += len(text) - link_chars
    has_own_text = list(map(bool, block_counts))
    trailing_sections = _find_trailing_sections(page)
    contains_main = [element.tag in ("h1", "main") for element in page.elements]
    for idx in range(len(page.elements) - 1, 0, -1):
        parent = page.elements[idx].parent
        block_counts[parent] += block_counts[idx]
        contains_main[parent] |= contains_main[idx]
        # Exclude boilerplate so that long comment sections cannot outweigh the article's wrapper.
        if not (
            idx in trailing_sections
            or _is_boilerplate(page.elements[idx], contains_main[idx])
        ):
            char_counts[parent] += char_counts[idx]

    paths = [_Path(0, "body")]
    path_ids = [0]
    id_by_key = {}
    for idx, element in enumerate(page.elements[1:], 1):
        parent_path = paths[path_ids[element.parent]]
        is_small = block_counts[idx] <= 1
        wraps_page = contains_main[idx] and 2 * char_counts[idx] > char_counts[0]
        is_trailing = idx in trailing_sections and not contains_main[idx]
        is_boilerplate = (
            parent_path.is_furniture
            or is_trailing
            or _is_boilerplate(element, wraps_page)
        )
        down = (
            0.0
            if is_boilerplate
            else _edge_weight(element, parent_path, is_small, has_own_text[idx])
        )
        up = _SAME_TEXT if is_small and element.tag != "article" else down
        segment = ".".join([element.tag, *element.classes.split()])
        if down == _OTHER_REGION and not element.classes and not is_small:
            segment += f"[{idx}]"
        in_article = parent_path.in_article or element.tag == "article"
        in_story = parent_path.in_story or _is_article(element)
        parent = path_ids[element.parent]
        key = (parent, segment, element.classes or up, down, in_story)
        if id_by_key.setdefault(key, len(paths)) == len(paths):
            paths.append(
                _Path(parent, segment, up, down, is_boilerplate, in_article, in_story)
            )
        path_ids.append(id_by_key[key])
        paths[id_by_key[key]].up = min(paths[id_by_key[key]].up, up)
    return paths, path_ids


def _find_trailing_sections(page: ParsedPage) -> set[int]:
    """Return the indices of elements that follow prose and start with a heading like "3 comments".

    A content section may have such a heading too. It is not flagged if a later sibling with the
    same structure has an ordinary heading.
    """
    sentinel = len(page.blocks)
    first_block = [sentinel] * len(page.elements)
    first_prose = [sentinel] * len(page.elements)
    for position, block in reversed(list(enumerate(page.blocks))):
        first_block[block.element] = position
        if page.elements[block.element].tag not in HEADINGS:
            first_prose[block.element] = position
    reversed_elements = list(enumerate(page.elements))[:0:-1]
    for idx, element in reversed_elements:
        first_block[element.parent] = min(first_block[element.parent], first_block[idx])
        first_prose[element.parent] = min(first_prose[element.parent], first_prose[idx])

    trailing_sections = set()
    content_signatures = set()
    for idx, element in reversed_elements:
        if element.tag in TEXT_TAGS or first_block[idx] == first_prose[idx]:
            continue
        heading = page.blocks[first_block[idx]]
        signature = (
            element.parent,
            element.tag,
            element.classes,
            page.elements[heading.element].tag,
        )
        if (
            not _TRAILING_SECTION_RE.fullmatch(heading.text)
            or heading.text in page.title
        ):
            content_signatures.add(signature)
        elif (
            signature not in content_signatures
            and first_prose[element.parent] < first_block[idx]
        ):
            trailing_sections.add(idx)
    return {
        idx for idx in trailing_sections if page.elements[idx].tag not in ARTICLE_TAGS
    }


def _is_boilerplate(element: Element, wraps_page: bool) -> bool:
    """Return whether the element's tag or names mark it as boilerplate.

    A form tag or a class like ``sidebar-left`` is ignored if the element wraps the main content.
    """
    is_marked = element.tag == "form" or _has_boilerplate_name(element.names)
    return element.tag in BOILERPLATE_TAGS or (is_marked and not wraps_page)


def _has_boilerplate_name(names: str) -> bool:
    return not _tokenize_names(names).isdisjoint(BOILERPLATE_WORDS)


def _is_article(element: Element) -> bool:
    return element.tag in ARTICLE_TAGS or not _tokenize_names(element.names).isdisjoint(
        ARTICLE_WORDS
    )


@lru_cache(maxsize=1024)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(
        word.lower() for word in _WORD_RE.findall(_MODIFIER_RE.sub("", names))
    )


def _edge_weight(
    element: Element, parent_path: _Path, is_small: bool, has_own_text: bool
) -> float:
    if element.tag in TEXT_TAGS or (element.tag in ("td", "th") and is_small):
        return _SAME_TEXT
    is_section = element.tag == "section" or (
        parent_path.in_article and element.tag != "article"
    )
    return _SAME_ARTICLE if is_section and not has_own_text else _OTHER_REGION


def _find_headline_and_lead(page: ParsedPage, element_paths: list[_Path]) -> list[int]:
    """Return the element indices of the headline and the first prose block after it, if present.

    The headline is the longest heading that appears in the title, or else the longest ``h1``.
    """
    headings, prose = [], []
    for position, (element, text, link_chars) in enumerate(page.blocks):
        path = element_paths[element]
        tag = page.elements[element].tag
        if path.is_furniture and not (tag == "h1" and path.in_story):
            continue
        if tag not in HEADINGS:
            if 2 * link_chars < len(text):
                prose.append((position, element))
        elif tag == "h1" or text in page.title:
            headings.append(
                (path.in_article, text in page.title, len(text), -position, element)
            )
    if not headings:
        return []
    *_, negated_position, headline = max(headings)
    return [
        headline,
        *[element for position, element in prose if position > -negated_position][:1],
    ]


def _score_heading_paths(
    page: ParsedPage, paths: list[_Path], path_ids: list[int], ratios: list[float]
) -> dict[int, float]:
    """Map each heading path to the highest ratio of its sibling or subsequent prose.

    This caps the heading's ratio, so a dropped region's heading is dropped with it. No caps are
    returned if the page's headings score well above all of its prose.
    """
    max_by_parent: dict[int, float] = defaultdict(float)
    max_after_heading, running_max = {}, 0.0
    for block in reversed(page.blocks):
        path_id = path_ids[block.element]
        if page.elements[block.element].tag in HEADINGS:
            max_after_heading[path_id] = running_max
        elif 2 * block.link_chars < len(block.text):
            running_max = max(running_max, ratios[path_id])
            max_by_parent[paths[path_id].parent] = max(
                max_by_parent[paths[path_id].parent], ratios[path_id]
            )
    if running_max < _SAME_ARTICLE * max(
        (ratios[path_id] for path_id in max_after_heading), default=0.0
    ):
        return {}
    return {
        path_id: max(ratio, max_by_parent[paths[path_id].parent])
        for path_id, ratio in max_after_heading.items()
    }


def _smooth_scores(paths: list[_Path], scores: list[float]) -> list[float]:
    """For each path, sum all ``scores``, each scaled by the edge weights leading to that path."""
    subtree_sums = list(scores)
    for path_id in range(len(paths) - 1, 0, -1):
        subtree_sums[paths[path_id].parent] += paths[path_id].up * subtree_sums[path_id]
    smoothed = subtree_sums[:1]
    for path, subtree_sum in zip(paths[1:], subtree_sums[1:]):
        smoothed.append(
            subtree_sum
            + path.down * max(smoothed[path.parent] - path.up * subtree_sum, 0.0)
        )
    return smoothed
