"""Low-rank decompositions of the sparse origin x destination x time tensor, computed without densifying it."""
