"""An exact self-join of documents on the Jaccard similarity of their word shingles."""

from tallywatch.llm.jaccard.join import (
    drop_near_copies,
    similar_pairs,
    similarity_classes,
)
from tallywatch.llm.jaccard.shingles import Similarity

__all__ = ["Similarity", "drop_near_copies", "similar_pairs", "similarity_classes"]
