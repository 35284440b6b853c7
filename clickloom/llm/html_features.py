"""Feature extraction for HTML elements: tag, names, content statistics and comparisons with siblings.

Each feature is a short string. Whether it indicates main content or boilerplate is learnt by the model.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

from clickloom.llm.html_tokens import Element, Page

_TAG_KINDS = (
    dict.fromkeys(
        "aside center details dialog div fieldset footer form header menu nav section td tr".split(),
        "box",
    )
    | dict.fromkeys("h1 h2 h3 h4 h5 h6 hgroup".split(), "heading")
    | dict.fromkeys("dl ol table tbody ul".split(), "list")
    | {"article": "article", "main": "article"}
)
# Names with one of these prefixes describe an element's topic or state rather than its purpose.
_QUALIFIERS = frozenset("cat category has is layout no tag topic with without".split())

_WORD_COUNT_BINS = (1, 5, 15, 40, 120)
_SHARE_BINS = (0.05, 0.2, 0.5, 0.8, 0.97)
_LINK_DENSITY_BINS = (0.01, 0.25, 0.6, 0.95)
_CAPTION_WORDS = 4
_WRAPPED_NAMES = 6
_LETTERS = re.compile(r"[^\W\d_]+|©")


@dataclass(slots=True)
class ContentStats:
    """Content statistics aggregated over an element's subtree.

    Attributes:
        prose: Number of words outside links.
        flow: Largest `prose` count in any one element's own text and its text or inline children, such as the
            sibling paragraphs of an article.
        heading: 2 if the subtree has an `h1`, 1 if it has any other heading, otherwise 0.
        signed: Largest number of sibling elements that start with a short line or link, such as a comment byline.
        opener: First run of text.
        wraps: Tags and name words of the nearest descendants that contain most of the element's words.
    """

    words: int = 0
    prose: int = 0
    flow: int = 0
    paragraphs: int = 0
    heading: int = 0
    article: bool = False
    signed: int = 0
    opener: str = ""
    opens_with: str = ""
    wraps: tuple[str, ...] = ()


def compute_content_stats(page: Page) -> list[ContentStats]:
    """Return content statistics for each element of the page, indexed by element number."""
    all_stats = [ContentStats() for _ in page.elements]
    for element, text, word_count, is_link in page.tokens:
        if word_count:
            stats = all_stats[element.number]
            if not stats.words:
                stats.opener, stats.opens_with = text, (
                    "link"
                    if is_link
                    else "short" if word_count <= _CAPTION_WORDS else "long"
                )
            stats.words += word_count
            stats.prose += 0 if is_link else word_count
    for element in reversed(page.elements):
        stats = all_stats[element.number]
        kind = _get_element_kind(element)
        flow_words, byline_count = stats.prose, 0
        paragraph_stats = (
            all_stats[child.number] for child in element.children if child.tag == "p"
        )
        stats.paragraphs = sum(
            paragraph.prose > _CAPTION_WORDS for paragraph in paragraph_stats
        )
        for child in element.children:
            child_stats = all_stats[child.number]
            if not stats.words:
                stats.opener, stats.opens_with = (
                    child_stats.opener,
                    child_stats.opens_with,
                )
            stats.words += child_stats.words
            stats.prose += child_stats.prose
            stats.article |= child_stats.article
            stats.flow, stats.heading = max(stats.flow, child_stats.flow), max(
                stats.heading, child_stats.heading
            )
            stats.signed, stats.paragraphs = max(stats.signed, child_stats.signed), max(
                stats.paragraphs, child_stats.paragraphs
            )
            flow_words += (
                child_stats.prose
                if _get_element_kind(child) in ("text", "inline")
                else 0
            )
            byline_count += len(child.children) > 1 and child_stats.opens_with in (
                "short",
                "link",
            )
        for child in element.children:
            if (
                _get_element_kind(child) in ("box", "article")
                and 2 * all_stats[child.number].words > stats.words
            ):
                child_names = (
                    f"<{child.tag}>",
                    *(name[-1] for name in child.names if name[0] not in _QUALIFIERS),
                )
                stats.wraps = tuple(
                    dict.fromkeys(child_names + all_stats[child.number].wraps)
                )[:_WRAPPED_NAMES]
        stats.flow, stats.signed = max(stats.flow, flow_words), max(
            stats.signed, byline_count
        )
        stats.article |= kind == "article" and stats.words > 0
        if kind == "heading" and stats.words:
            stats.heading, stats.flow = max(stats.heading, 1 + (element.tag == "h1")), 0
            stats.opens_with = "heading" if stats.prose else "linked heading"
    return all_stats


def extract_element_features(
    page: Page,
) -> Iterator[tuple[Element, Element, list[str]]]:
    """Yield `(parent, element, features)` for each non-root element that contains words, parents before children."""
    all_stats = compute_content_stats(page)
    scopes = ["page"] * len(page.elements)
    for parent in page.elements:
        children = [child for child in parent.children if all_stats[child.number].words]
        if not children:
            continue
        scope = (
            parent.tag
            if _get_element_kind(parent) == "article"
            else scopes[parent.number]
        )
        if len(children) == 1:
            only_child_feature = (
                f"alone in {_get_element_kind(parent)}"
                if parent.number
                else "alone on the page"
            )
            positions = [
                [
                    only_child_feature,
                    f"{_classify_role(children[0], all_stats[children[0].number])} {only_child_feature}",
                ]
            ]
        else:
            positions = _positions(
                children,
                [all_stats[child.number] for child in children],
                all_stats[parent.number],
            )
        for child, position in zip(children, positions):
            scopes[child.number] = scope
            stats, kind = all_stats[child.number], _get_element_kind(child)
            base_features = [
                *position,
                *_content_features(stats),
                f"in {scope}",
                f"{_classify_role(child, stats)} in {scope}",
            ]
            base_features.append(
                f"page flow {_bin_share(stats.flow, all_stats[0].flow)}"
            )
            features = [f"{kind}: {feature}" for feature in base_features]
            features += _markup_features(
                child.tag, child.names, child.hidden, scope, stats.heading
            )
            features += [f"wraps {name}" for name in stats.wraps]
            if caption := _extract_caption(stats.opener):
                features.append(
                    f"text in {scope} says {caption}"
                    if kind == "text"
                    else f"says {caption}"
                )
            yield parent, child, features


def _get_element_kind(element: Element) -> str:
    return _TAG_KINDS.get(element.tag) or ("text" if element.is_block else "inline")


def _bin_share(count: int, total: int) -> int:
    return bisect_right(_SHARE_BINS, count / max(total, 1))


def _content_features(stats: ContentStats) -> list[str]:
    size_bin = bisect_right(_WORD_COUNT_BINS, stats.prose)
    link_bin = bisect_right(_LINK_DENSITY_BINS, 1 - stats.prose / stats.words)
    return [
        f"size {size_bin}, opens with {stats.opens_with}",
        f"links {link_bin}",
        f"opens with {stats.opens_with}",
        f"heading {stats.heading}, flow {bisect_right(_WORD_COUNT_BINS, stats.flow)}",
        f"heading {stats.heading}, article {stats.article}",
        f"signed {min(stats.signed, 2)}, article {stats.article}",
        f"paragraphs {min(stats.paragraphs, 3)}",
    ]


def _positions(
    children: list[Element], child_stats: list[ContentStats], parent_stats: ContentStats
) -> list[list[str]]:
    """Return each child's positional features: its share of the parent's non-link words and its siblings' roles."""
    roles = [
        _classify_role(child, stats) for child, stats in zip(children, child_stats)
    ]
    shares = [
        f"share {_bin_share(stats.prose, parent_stats.prose)}" for stats in child_stats
    ]
    features = [
        [share, f"flow {_bin_share(stats.flow, parent_stats.flow)}"]
        for share, stats in zip(shares, child_stats)
    ]
    for side, indices in (
        ("after", range(len(roles))),
        ("before", reversed(range(len(roles)))),
    ):
        seen_roles = set()
        neighbour_role = "nothing"
        seen_article = False
        for index in indices:
            features[index].append(f"right {side} {neighbour_role}")
            for role in seen_roles:
                features[index] += [f"{side} {role}", f"{roles[index]} {side} {role}"]
            if seen_article and (
                side == "after" or _get_element_kind(children[index]) == "box"
            ):
                features[index] += [
                    f"{feature} {side} an article"
                    for feature in ("any", shares[index], roles[index])
                ]
            seen_roles.add(neighbour_role := roles[index])
            seen_article |= _get_element_kind(
                children[index]
            ) == "article" and not _is_teaser(child_stats[index])
    return features


def _is_teaser(stats: ContentStats) -> bool:
    return (
        stats.opens_with in ("link", "linked heading")
        and stats.words - stats.prose > 1
        and stats.flow < _WORD_COUNT_BINS[3]
    )


def _classify_role(element: Element, stats: ContentStats) -> str:
    """Return a coarse category for an element, used in its own features and those of its siblings."""
    kind = _get_element_kind(element)
    if kind == "heading":
        return f"heading {stats.heading}"
    if 2 * stats.prose < stats.words:
        return "links"
    if kind in ("text", "inline", "list") and not stats.heading:
        return "prose" if stats.prose >= _WORD_COUNT_BINS[2] else "line"
    title_kind = ("untitled", "titled", "headlined")[stats.heading]
    if _is_teaser(stats):
        return f"{title_kind} teaser"
    return f"{title_kind} {'long' if stats.flow >= _WORD_COUNT_BINS[3] else 'short'} {'article' if stats.article else 'box'}"


@lru_cache(maxsize=4096)
def _markup_features(
    tag: str, names: tuple[tuple[str, ...], ...], hidden: bool, scope: str, heading: int
) -> tuple[str, ...]:
    features = {
        f"<{tag}>",
        f"<{tag}> in {scope}, heading {heading}",
        "hidden" if hidden else "shown",
    }
    for first, *rest in names:
        if not rest:
            features |= {
                f"named {first}",
                f"name ends in {first}",
                f"name begins with {first}",
            }
        elif first not in _QUALIFIERS:
            features |= {
                f"name begins with {first}",
                f"name ends in {rest[-1]}",
                "name has parts",
            }
            features |= {f"named {word}" for word in (first, *rest)}
    if tag not in _TAG_KINDS:
        features |= {
            f"text {feature}"
            for feature in features
            if feature.startswith(("named", "hidden"))
        }
    return tuple(features)


def _extract_caption(leading_text: str) -> str:
    """Normalize a short first line, such as "3 comments", for use as a single feature."""
    words = _LETTERS.findall(leading_text[:60].lower())
    return "©" if "©" in words else " ".join(words) * (len(words) <= _CAPTION_WORDS)
