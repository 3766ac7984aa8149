"""Extract markup, text length and position features from DOM nodes for the content model."""

from collections.abc import Sequence
from typing import NamedTuple

from tallywatch.llm.extraction.dom import CONTENT_CUES, Node

# Maps tags to structural roles. Unlisted tags are generic containers.
ROLES = {
    "h1": "title",
    **dict.fromkeys(["h2", "h3", "h4", "h5", "h6"], "heading"),
    **dict.fromkeys(["p", "pre", "blockquote", "figure", "figcaption"], "prose"),
    **dict.fromkeys(["ul", "ol", "dl", "li", "dd", "dt"], "list"),
    **dict.fromkeys(
        ["table", "caption", "thead", "tbody", "tfoot", "tr", "td", "th"], "table"
    ),
    "body": "page",
}


class NodeFeatures(NamedTuple):
    """A node's features. Many nodes share the same values, so each combination is scored once."""

    is_leaf: bool
    role: str
    own_cues: frozenset[str]
    nearest_cues: frozenset[str]
    all_cues: frozenset[str]
    page_cues: frozenset[str]
    length: int
    linked: int
    share: int
    to_core: str
    to_title: str

    def features(self) -> list[str]:
        boilerplate_cues = self.nearest_cues - CONTENT_CUES
        cue_type = (
            "boilerplate"
            if boilerplate_cues
            else "content" if self.nearest_cues else "none"
        )
        feature_names = [
            "any",
            f"role {self.role}",
            f"length {self.length}",
            f"linked {self.linked}",
            f"share {self.share}",
            f"named {cue_type}",
            f"named {cue_type}, linked {self.linked}",
            f"named {cue_type}, {self.to_core} core",
            f"{self.to_core} core, {self.to_title} title",
            f"{self.to_core} core, role {self.role}",
            f"{self.to_title} title",
            *[f"is {cue}" for cue in self.own_cues],
            *[f"nearest {cue}" for cue in self.nearest_cues],
            *[f"within {cue}" for cue in self.all_cues],
            *[
                f"within {cue}, {self.to_title} title"
                for cue in self.all_cues & CONTENT_CUES
            ],
            *[f"outside the page's {cue}" for cue in self.page_cues - self.all_cues],
        ]
        return [
            f"{'text' if self.is_leaf else 'element'}: {name}"
            for name in sorted(feature_names)
        ]


def extract_node_features(nodes: Sequence[Node]) -> list[NodeFeatures]:
    n_chars = [len(node.text) for node in nodes]
    n_linked = [node.n_linked for node in nodes]
    subtree_ends = list(range(1, len(nodes) + 1))
    for i in range(len(nodes) - 1, 0, -1):
        parent_idx = nodes[i].parent
        n_chars[parent_idx] += n_chars[i]
        n_linked[parent_idx] += n_linked[i]
        subtree_ends[parent_idx] = max(subtree_ends[parent_idx], subtree_ends[i])

    all_cues = [frozenset()]
    for node in nodes[1:]:
        all_cues.append(
            all_cues[node.parent] | node.cues if node.cues else all_cues[node.parent]
        )
    title_idx = _find_title_node(nodes, all_cues)
    is_wrapper = [
        i <= title_idx < subtree_ends[i] if title_idx else n_chars[i] == n_chars[0]
        for i in range(len(nodes))
    ]
    nearest_cues = _nearest_cues(nodes, is_wrapper)
    page_cues = frozenset().union(
        *(cues for cues in set(nearest_cues) if cues <= CONTENT_CUES)
    )
    main_container_idx = _find_main_container(nodes, nearest_cues, title_idx)

    def get_relative_position(i: int, target_idx: int | None) -> str:
        if target_idx is None:
            return "no"
        if i <= target_idx < subtree_ends[i]:
            return "holds"
        if target_idx < i < subtree_ends[target_idx]:
            return "inside"
        target_parent = max(nodes[target_idx].parent, 0)
        return ("just " if target_parent < i < subtree_ends[target_parent] else "") + (
            "before" if i < target_idx else "after"
        )

    return [
        NodeFeatures(
            bool(node.text),
            ROLES.get(node.tag or nodes[node.parent].tag, "container"),
            node.cues,
            nearest_cues[i],
            all_cues[i],
            page_cues,
            min(n_chars[i].bit_length() // 2, 5),
            4 * n_linked[i] // (n_chars[i] + 1),
            3 * n_chars[i] // (n_chars[0] + 1),
            get_relative_position(i, main_container_idx),
            get_relative_position(i, title_idx),
        )
        for i, node in enumerate(nodes)
    ]


def _nearest_cues(
    nodes: Sequence[Node], is_wrapper: Sequence[bool]
) -> list[frozenset[str]]:
    """Return the cues of the page section that each node belongs to.

    Boilerplate cues override those of descendants, so ``content`` or ``article`` inside a sidebar
    or comment stays boilerplate. Elements that wrap the title or the whole page, such as a
    page-wide form, do not override their descendants' cues.
    """
    nearest_cues = [frozenset()]
    in_boilerplate = [False]
    for i, node in enumerate(nodes[1:], start=1):
        inherits_cues = in_boilerplate[node.parent] or not node.cues
        nearest_cues.append(nearest_cues[node.parent] if inherits_cues else node.cues)
        is_boilerplate = not (node.cues <= CONTENT_CUES or is_wrapper[i])
        in_boilerplate.append(in_boilerplate[node.parent] or is_boilerplate)
    return nearest_cues


def _find_title_node(
    nodes: Sequence[Node], all_cues: Sequence[frozenset[str]]
) -> int | None:
    """Return the index of the ``<h1>`` most likely to be the article title, not the site title."""

    def get_penalties(i: int) -> tuple[bool, bool]:
        return not all_cues[i] & CONTENT_CUES, not all_cues[i] <= CONTENT_CUES

    headings = (i for i, node in enumerate(nodes) if node.tag == "h1")
    return min(
        (i for i in headings if not all(get_penalties(i))),
        key=get_penalties,
        default=None,
    )


def _find_main_container(
    nodes: Sequence[Node], nearest_cues: Sequence[frozenset[str]], title_idx: int | None
) -> int | None:
    """Return the index of the container with the most non-link text of its own.

    The title's container is given extra weight.
    """
    scores = {}
    for i, node in enumerate(nodes):
        if len(node.text) > node.n_linked and nearest_cues[i] <= CONTENT_CUES:
            parent = nodes[node.parent]
            is_only_child = node.parent == i - 1 and (
                i + 1 == len(nodes) or nodes[i + 1].parent != node.parent
            )
            container_idx = (
                max(parent.parent, 0)
                if is_only_child or parent.tag == "p"
                else node.parent
            )
            scores[container_idx] = (
                scores.get(container_idx, 0) + len(node.text) - node.n_linked
            )
    if title_idx is not None and nodes[title_idx].parent in scores:
        scores[nodes[title_idx].parent] *= 3
    return max(scores, key=scores.get, default=None)
