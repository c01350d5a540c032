"""Represent the DOM nodes of a batch of pages as one forest, with features and labels for the content model."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import chain

import numpy as np

from equipoise.llm.arrays import counts_to_bounds, document_indices
from equipoise.llm.dom import TEXT, Dom
from equipoise.llm.page_names import name_hints
from equipoise.llm.tree_model import Trees

# A node is boilerplate (no article text), an ancestor of the article, or part of the article.
STATES = FURNITURE, WRAPPER, CONTENT = range(3)
# An edge points to either an element or a text block.
EDGE_KINDS = 2

# Tags grouped by their structural role in a page.
_TAG_GROUPS = (
    TEXT,
    "article",
    "main",
    "div section center",
    "tr td th",
    "p blockquote pre",
    "h1",
    "h2",
    "h3 h4 h5 h6",
    "ul ol dl table figure details",
    "li dt dd caption figcaption summary",
    "header hgroup",
    "nav menu aside footer dialog address",
    "form fieldset legend",
)
_TAG_TO_GROUP = {
    tag: group for group, tags in enumerate(_TAG_GROUPS, 1) for tag in tags.split()
}

# Phrases typical of notices, forms and reader comments.
_BOILERPLATE_PHRASES = re.compile(
    "©|all rights reserved|use[sd]? cookies|privacy policy|subscribe|sign (?:in|up)|log ?in|advertisement|sponsored|"
    "share (?:this|on)|read more|related|comments?\\b|reply|wrote:|says:|\\bago\\b"
)
_MAX_BOILERPLATE_CHARS = 200
# A headline followed by less text than this may be just a title and summary preceding the article body.
_MAX_SUMMARY_LENGTH = 200


class PageForest:
    def __init__(self, htmls: Sequence[str]) -> None:
        doms = [Dom(html) for html in htmls]

        def concat_field(field: str) -> list:
            return list(chain.from_iterable(getattr(dom, field) for dom in doms))

        self.bounds = counts_to_bounds(
            np.array([len(dom.parents) for dom in doms], dtype=np.int64)
        )
        self.texts = concat_field("texts")
        self._names = concat_field("names")
        self._link_chars = concat_field("link_chars")
        self._groups = np.array(
            [_TAG_TO_GROUP.get(tag, 0) for tag in concat_field("tags")], dtype=np.int64
        )
        self._roots, self._is_text = self.bounds[
            document_indices(self.bounds)
        ], self._is(TEXT)
        parents, depths = (
            np.array(concat_field(field), dtype=np.int64)
            for field in ("parents", "depths")
        )
        self.trees = Trees(
            np.where(parents < 0, -1, parents + self._roots),
            depths,
            self._is_text.astype(np.int64),
        )

    def features(self) -> np.ndarray:
        """Return one feature row per node. Text nodes encode only their tag and rely on the parent edge for context."""
        trees, is_element = self.trees, ~self._is_text
        hints = {names: name_hints(names) for names in set(self._names)}
        boilerplate_hint, content_hint, header_hint = np.array(
            [hints[names] for names in self._names], dtype=bool
        ).T
        node_chars = np.array([len(text) for text in self.texts])
        chars = trees.subtree_sums(node_chars)
        node_prose_chars = node_chars - np.array(self._link_chars)
        # Some sites wrap the whole page in a form.
        is_boilerplate = (
            boilerplate_hint
            | self._is("nav")
            | (self._is("form") & (chars < 0.9 * chars[self._roots]))
        )
        has_headline = (
            trees.subtree_sums(self._headlines(node_prose_chars, is_boilerplate)) > 0
        )
        # Others wrap the article in an element named after the adjacent sidebar.
        is_boilerplate &= ~has_headline
        boilerplate_hint = boilerplate_hint & ~has_headline
        outside_boilerplate = trees.path_sums(is_boilerplate) == 0
        is_landmark = (
            self._is("article") | self._is("main") | content_hint
        ) & ~boilerplate_hint
        is_title = self._is("h1") & outside_boilerplate

        has_boilerplate_phrase = list(map(_is_boilerplate_phrase, self.texts))
        node_counts = [
            self._link_chars,
            self._is_text,
            has_boilerplate_phrase,
            is_title,
            is_landmark & outside_boilerplate,
        ]
        link_chars, blocks, boilerplate_blocks, titles, landmarks = trees.subtree_sums(
            np.stack(node_counts, axis=1)
        ).T
        prose_chars = chars - link_chars
        prose_ratio = prose_chars / np.maximum(prose_chars[self._roots], 1)
        parents = np.where(trees.parents < 0, self._roots, trees.parents)
        max_child_prose_chars = np.zeros(len(prose_chars))
        np.maximum.at(
            max_child_prose_chars, parents, prose_chars * (trees.parents >= 0)
        )
        titles_before = counts_to_bounds(is_title)
        inside_landmark = trees.path_sums(is_landmark)[parents] > 0
        # The innermost landmark containing a title and additional text is very likely the whole article.
        is_titled = (
            is_landmark
            & (titles > 0)
            & (trees.subtree_sums(self._is_text & outside_boilerplate) > titles)
        )
        titled_landmarks = trees.subtree_sums(is_titled)
        inside_article = trees.path_sums(is_titled & (titled_landmarks == 1)) > 0
        element_features = [
            is_boilerplate,
            boilerplate_hint,
            boilerplate_hint * (prose_ratio > 0.9),
            ~outside_boilerplate,
            content_hint & ~boilerplate_hint,
            header_hint,
            chars == 0,
            np.log1p(chars) / 5,
            np.log1p(chars / np.maximum(blocks, 1)) / 5,
            prose_ratio,
            prose_chars >= max_child_prose_chars[parents],
            link_chars / np.maximum(chars, 1),
            link_chars > 0.7 * chars,
            boilerplate_blocks / np.maximum(blocks, 1),
            titles > 0,
            (titles == 0)
            & (titles[self._roots] > 0)
            & (titles_before[:-1] == titles_before[self._roots]),
            np.bincount(parents[is_title], minlength=len(parents))[parents] > 0,
            landmarks > is_landmark,
            inside_landmark,
            ~inside_landmark & (landmarks == 0) & (landmarks[self._roots] > 0),
            ~inside_article
            & (titled_landmarks == 0)
            & (titled_landmarks[self._roots] > 0),
            is_titled & (titled_landmarks == 1),
            is_titled & self._is("article"),
            *self._around_headline(
                has_headline,
                node_prose_chars,
                outside_boilerplate,
                header_hint | self._is("header"),
            ),
        ]
        tag_features = np.eye(len(_TAG_GROUPS) + 1)[self._groups]
        return np.hstack(
            [tag_features, np.stack(element_features, axis=1) * is_element[:, None]]
        )

    def states(self, main_texts: Sequence[str]) -> np.ndarray:
        """Derive ground-truth states from each page's main text. The article is its blocks' lowest common ancestor."""
        is_main = np.zeros(len(self.texts), dtype=bool)
        for page, main_text in enumerate(main_texts):
            lines, page_slice = set(main_text.split("\n")) - {""}, slice(
                *self.bounds[page : page + 2]
            )
            is_main[page_slice] = [text in lines for text in self.texts[page_slice]]
        main_counts = self.trees.subtree_sums(is_main)
        is_common_ancestor = (
            (main_counts > 0)
            & (main_counts == main_counts[self._roots])
            & ~self._is_text
        )
        states = np.where(main_counts > 0, CONTENT, FURNITURE)
        states[self.trees.parents[is_common_ancestor & (self.trees.parents >= 0)]] = (
            WRAPPER
        )
        return states

    def join(self, is_selected: np.ndarray) -> list[str]:
        """Join each page's selected text blocks with newlines."""
        selected = np.flatnonzero(is_selected & self._is_text)
        lines = [self.texts[node] for node in selected.tolist()]
        bounds = np.searchsorted(selected, self.bounds).tolist()
        return ["\n".join(lines[start:end]) for start, end in zip(bounds, bounds[1:])]

    def _headlines(
        self, node_prose_chars: np.ndarray, is_boilerplate: np.ndarray
    ) -> np.ndarray:
        """Flag each page's most likely headline: the `h1` or `h2` that introduces the most prose, weighted by level.

        Inside boilerplate, only an `h1` is eligible, and only if it is within `article` or `main` or
        introduces a large part of the page.
        """
        trees = self.trees
        nodes = np.arange(len(node_prose_chars))
        headings = np.flatnonzero(self._is_heading())
        prose_before = np.append(
            0, np.cumsum(node_prose_chars * (trees.path_sums(self._is_heading()) == 0))
        )
        ends = nodes + trees.subtree_sums(np.ones(len(nodes))).astype(np.int64)
        pages = self._roots[headings]
        parent_ends = ends[trees.parents[headings]]
        next_headings = np.minimum(np.append(headings[1:], len(nodes)), ends[pages])
        prose_in_parent = prose_before[parent_ends] - prose_before[headings]
        prose_after_parent = np.maximum(
            prose_before[next_headings] - prose_before[parent_ends], 0
        )
        weights = (20 * self._is("h1") + self._is("h2")) * (
            trees.subtree_sums(node_prose_chars) > 0
        )
        in_article = (
            trees.path_sums(self._is("article") | self._is("main"))[headings] > 0
        )
        is_large = 3 * prose_in_parent > np.maximum(
            prose_before[ends[pages]] - prose_before[pages], _MAX_SUMMARY_LENGTH
        )
        is_eligible = (trees.path_sums(is_boilerplate)[headings] == 0) | (
            self._is("h1")[headings] & (in_article | is_large)
        )
        scores = (
            (prose_in_parent + prose_after_parent / 10)
            * weights[headings]
            * (1 + 4 * in_article)
            * is_eligible
        )
        order = np.lexsort((-scores, pages))
        best = order[np.unique(pages[order], return_index=True)[1]]
        return np.isin(nodes, headings[best[scores[best] > 0]])

    def _around_headline(
        self,
        has_headline: np.ndarray,
        node_prose_chars: np.ndarray,
        outside_boilerplate: np.ndarray,
        is_header: np.ndarray,
    ) -> list[np.ndarray]:
        """Compute position features relative to the core, the deepest element with the headline and prose after it.

        These work without semantic tags or class names, but the core is never just a fragment of an `article`.
        """
        trees = self.trees
        roots = self._roots
        n_nodes = len(node_prose_chars)
        parents = np.where(trees.parents < 0, roots, trees.parents)
        is_heading = self._is_heading()
        headlines_before = counts_to_bounds(has_headline & is_heading)
        after_headline = headlines_before[:-1] > headlines_before[roots]
        body_chars = trees.subtree_sums(
            node_prose_chars
            * (
                outside_boilerplate
                & after_headline
                & (trees.path_sums(is_heading) == 0)
            )
        )
        is_fragment = is_header | (
            (trees.path_sums(self._is("article")) > 0) & ~self._is("article")
        )
        is_core_candidate = has_headline & (body_chars > 0) & ~is_fragment
        is_core = is_core_candidate & (trees.subtree_sums(is_core_candidate) == 1)
        in_core = trees.path_sums(is_core) > 0
        core_body_chars = np.bincount(roots, body_chars * is_core, n_nodes)[roots]
        outside_core = (core_body_chars > 0) & ~in_core & ~has_headline
        after_core = outside_core & after_headline
        is_trailing_branch = after_core & has_headline[parents]
        # An element that also has text before the headline, such as a menu, covers more than the article.
        has_leading_text = has_headline & (
            trees.subtree_sums(self._is_text & ~after_headline) > 0
        )
        core_in_cell = (
            np.bincount(roots, is_core * trees.path_sums(self._is("td")), n_nodes)[
                roots
            ]
            > 0
        )
        paragraph_ratio = np.bincount(
            parents, body_chars * self._is("p"), n_nodes
        ) / np.maximum(body_chars, 1)
        starts_with_heading = np.append(
            is_heading[1:] & (trees.parents[1:] == np.arange(n_nodes - 1)), False
        )
        features = [
            has_headline,
            is_core,
            in_core & outside_boilerplate,
            outside_core & ~after_headline,
            after_core,
            has_leading_text,
            is_trailing_branch,
            is_trailing_branch & has_leading_text[parents],
            outside_core & core_in_cell,
            has_leading_text & core_in_cell,
            is_trailing_branch & (core_body_chars > _MAX_SUMMARY_LENGTH),
            is_trailing_branch & starts_with_heading,
            is_trailing_branch * paragraph_ratio,
            is_trailing_branch
            * body_chars
            / np.maximum(body_chars + core_body_chars, 1),
        ]
        # An `h1` with a substantial body is a much stronger signal than other headlines, so it gets separate weights.
        headline_is_h1 = (
            np.bincount(roots, has_headline & self._is("h1"), n_nodes)[roots] > 0
        )
        return [
            *features,
            *(
                feature * (headline_is_h1 & (core_body_chars > _MAX_SUMMARY_LENGTH))
                for feature in features
            ),
        ]

    def _is_heading(self) -> np.ndarray:
        return self._is("h1") | self._is("h2") | self._is("h3")

    def _is(self, tag: str) -> np.ndarray:
        """Return a mask of the nodes in the same tag group as `tag`."""
        return self._groups == _TAG_TO_GROUP[tag]


def _is_boilerplate_phrase(text: str) -> bool:
    return 0 < len(text) <= _MAX_BOILERPLATE_CHARS and bool(
        _BOILERPLATE_PHRASES.search(text.lower())
    )
