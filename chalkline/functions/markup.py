"""Element extraction from raw HTML.

Spark has no function for matching nested tags, so pages are processed in an Arrow UDF. The UDF
only locates elements, using vectorized operations over the tags of a batch of pages. The crawl
jobs do all further processing with Spark expressions. Pages are assumed to be browser DOM dumps:
elements are closed and properly nested, and attribute values are double-quoted.
"""

import html
import html.entities
import re
import sys
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Large enough to benefit from vectorization, small enough to limit memory use.
PAGE_BATCH_SIZE = 500

_SELECTOR_STEP = r"(> )?(?=[\w.])([\w-]*)\.?([\w-]*)"
_VOID_TAGS = "area|base|br|col|embed|hr|img|input|link|meta|param|source|track|wbr"

# Matches comments, raw text elements and tags with an angle bracket inside an attribute value.
_AMBIGUOUS_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea)[\s>].*?(?:</(?P=raw)\s*>|\Z)
           | (?P<tag>[a-z][^">]*+(?:"[^"<>]*+"[^">]*+)*+(?:"[^"]*+"[^">]*+)++)> )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(frozen=True)
class ElementSelector:
    """A CSS selector and the value to extract from each matching element.

    ``css`` is a path of ``tag``, ``.class`` or ``tag.class`` steps, with `` > `` before a direct child.
    ``take`` is ``"text"`` (entities decoded, whitespace collapsed), ``"html"``, ``"@name"`` for an attribute,
    a nested ``ElementSelector`` to search within the element, or a dict of these to produce a struct.
    """

    css: str
    take: "str | Find | dict" = "text"

    def __post_init__(self):
        if not re.fullmatch(f"{_SELECTOR_STEP}( {_SELECTOR_STEP})*", self.css):
            raise ValueError(f"Unsupported selector: {self.css!r}")


def find_all(page: Column | str, selector: ElementSelector) -> Column:
    """Return an array with one entry per matching element, in document order. A null page yields an empty array."""

    @arrow_udf(_get_result_type(selector))
    def find_elements(pages: pa.Array) -> pa.Array:
        tag_indexes = (
            _TagIndex(pages.slice(start, PAGE_BATCH_SIZE))
            for start in range(0, len(pages), PAGE_BATCH_SIZE)
        )
        return pa.concat_arrays(
            [tag_index.take(selector, tag_index.pages) for tag_index in tag_indexes]
        )

    # Mark the UDF nondeterministic, or the optimizer duplicates it into filters and pages are parsed twice.
    return find_elements.asNondeterministic()(page)


class _TagIndex:
    """Tags and their trailing text for a page batch, in document order. Elements are identified by start tag index."""

    def __init__(self, pages: pa.Array):
        sanitized = pa.array(
            [
                _AMBIGUOUS_MARKUP.sub(_sanitize_markup, page or "")
                for page in pages.to_pylist()
            ],
            pa.string(),
        )
        tokens = pc.split_pattern(sanitized, "<")
        page_offsets = tokens.offsets.to_numpy()
        self._tags = tokens.flatten().dictionary_encode()

        is_paired = ~self._where(rf"(?i)^/?({_VOID_TAGS})[\s/>]|^[^>]*/>|^[^>]*$")
        is_start_tag = is_paired & self._where("^[a-zA-Z]")
        is_end_tag = is_paired & self._where("^/")
        self._depth = (
            np.cumsum(is_start_tag.astype(np.int64) - is_end_tag) - is_start_tag
        )

        # An element ends at the next end tag at the same depth or at the end of its page, whichever is first.
        starts = np.flatnonzero(is_start_tag)
        page_ends = np.repeat(page_offsets[1:], np.diff(page_offsets))
        self._ends = np.arange(len(self._tags))
        self._ends[starts] = self._nearest(
            np.flatnonzero(is_end_tag), starts, self._depth[starts], after=True
        )
        self._ends = np.minimum(self._ends, page_ends)

        # The text before a page's first tag acts as a root element spanning the whole page.
        self.pages = page_offsets[:-1]
        self._ends[self.pages] = page_offsets[1:]

    def take(
        self, spec: str | ElementSelector | dict, elements: np.ndarray
    ) -> pa.Array:
        """Extract one value per element. See ``ElementSelector.take`` for the supported specs."""
        if isinstance(spec, dict):
            return pa.StructArray.from_arrays(
                [self.take(subspec, elements) for subspec in spec.values()], list(spec)
            )
        if isinstance(spec, ElementSelector):
            matches = self._matching(spec.css)
            offsets, indices = _expand_ranges(
                matches.searchsorted(elements, "right"),
                matches.searchsorted(self._ends[elements]),
            )
            return pa.ListArray.from_arrays(
                offsets, self.take(spec.take, matches[indices])
            )
        if spec.startswith("@"):
            attribute = pc.extract_regex(
                self._at(elements), rf'^[^>]*?\s(?i:{spec[1:]})="(?P<value>[^"]*)"'
            )
            return _decode_entities(
                pc.struct_field(attribute, "value"), _unescape_attribute
            )

        offsets, indices = _expand_ranges(elements, self._ends[elements])
        markup = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._at(indices)), "<"
        )
        if spec == "html":
            return pc.replace_substring_regex(markup, "^[^>]*>", "")
        text = _decode_entities(
            pc.replace_substring_regex(markup, "(?:^|<)[^<>]*>", ""), html.unescape
        )
        return pc.ascii_trim_whitespace(
            pc.replace_substring_regex(text, r"[[:space:]]{2,}|[\t-\r]", " ")
        )

    def _matching(self, css: str) -> np.ndarray:
        matches = self.pages
        for combinator, tag_name, class_name in re.findall(_SELECTOR_STEP, css):
            suffix_pattern = (
                rf'\s(?:[^>]*\s)?(?i:class)="(?:[^"]*\s)?{class_name}[\s"]'
                if class_name
                else r"[\s/>]"
            )
            candidates = np.flatnonzero(
                self._where(rf"^(?i:{tag_name or r'[a-z][^\s>]*'}){suffix_pattern}")
            )
            matches = (
                self._children(matches, candidates)
                if combinator
                else self._descendants(matches, candidates)
            )
        return matches

    def _descendants(self, ancestors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates nested inside any of the ancestors."""
        running_max_end = np.append(0, np.maximum.accumulate(self._ends[ancestors]))
        return candidates[
            candidates < running_max_end[ancestors.searchsorted(candidates)]
        ]

    def _children(self, parents: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates nested inside the nearest preceding parent one level up."""
        nearest_parent = self._nearest(
            parents, candidates, self._depth[candidates] - 1, after=False
        )
        return candidates[
            (nearest_parent >= 0)
            & (candidates < self._ends[np.maximum(nearest_parent, 0)])
        ]

    def _nearest(
        self, candidates: np.ndarray, tags: np.ndarray, depth: np.ndarray, after: bool
    ) -> np.ndarray:
        """Return each tag's next or previous candidate at ``depth``, or an out-of-range index if there is none."""
        stride = len(self._tags)
        sorted_keys = np.concatenate(
            [
                [-(2**62)],
                np.sort(self._depth[candidates] * stride + candidates),
                [2**62],
            ]
        )
        return (
            sorted_keys[sorted_keys.searchsorted(depth * stride + tags) - (not after)]
            - depth * stride
        )

    def _where(self, pattern: str) -> np.ndarray:
        """Return a mask of matching tags. Tags repeat heavily, so the regex runs once per distinct value."""
        matches = pc.match_substring_regex(self._tags.dictionary, pattern).to_numpy(
            zero_copy_only=False
        )
        return matches.take(self._tags.indices.to_numpy())

    def _at(self, indices: np.ndarray) -> pa.Array:
        return self._tags.take(indices).dictionary_decode()


def _get_result_type(spec: str | ElementSelector | dict) -> DataType:
    if isinstance(spec, ElementSelector):
        return ArrayType(_get_result_type(spec.take))
    if isinstance(spec, dict):
        return StructType(
            [
                StructField(name, _get_result_type(subspec))
                for name, subspec in spec.items()
            ]
        )
    return StringType()


def _sanitize_markup(match: re.Match) -> str:
    return (
        f"<{match['tag'].replace('<', '&lt;').replace('>', '&gt;')}>"
        if match["tag"]
        else ""
    )


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand each pair into ``start, ..., stop - 1`` and return the list offsets and flattened values."""
    lengths = np.maximum(stops - starts, 0)
    offsets = np.append(0, np.cumsum(lengths))
    return offsets.astype(np.int32), np.arange(offsets[-1]) + np.repeat(
        starts - offsets[:-1], lengths
    )


def _decode_entities(texts: pa.Array, unescape: Callable[[str], str]) -> pa.Array:
    escaped = pc.match_substring(texts, "&").fill_null(False)
    return pc.replace_with_mask(
        texts,
        escaped,
        pa.array(map(unescape, texts.filter(escaped).to_pylist()), pa.string()),
    )


def _unescape_attribute(value: str) -> str:
    """Decode only semicolon-terminated entities, so query strings such as ``?a=1&copy=2`` are preserved."""
    entities = html.entities.html5
    return re.sub(
        r"&(#?\w+;)",
        lambda m: html.unescape(m[0]) if "#" in m[1] else entities.get(m[1], m[0]),
        value,
    )
