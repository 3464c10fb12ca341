"""Record linkage on Spark: build crosswalks between registries that have no shared identifier."""

from crossweave.functions.overlap import contains_either
from crossweave.operators.best_pairs import top_matches
from crossweave.operators.bridge import Bridge
from crossweave.operators.canonicalize import canonicalize
from crossweave.operators.containment import (
    MatchRule,
    containment_join,
    match_pairs,
    match_targets,
)
from crossweave.operators.linkage import Linker, link
from crossweave.operators.ranking import keep_first, top_k
from crossweave.operators.registry import Registry
from crossweave.operators.releases import change_feed, diff_releases
from crossweave.operators.scoring import score_pairs
from crossweave.operators.similarity import similar_pairs
from crossweave.operators.values import fill_missing, rewrite_values
from crossweave.plans.plants import link_plants
from crossweave.settings import build_session
from crossweave.sources.tables import InputError, Layout

__all__ = [
    "Bridge",
    "InputError",
    "Layout",
    "Linker",
    "MatchRule",
    "Registry",
    "build_session",
    "canonicalize",
    "change_feed",
    "containment_join",
    "contains_either",
    "diff_releases",
    "fill_missing",
    "keep_first",
    "link",
    "link_plants",
    "match_pairs",
    "match_targets",
    "rewrite_values",
    "score_pairs",
    "similar_pairs",
    "top_k",
]
