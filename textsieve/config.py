"""Settings of one deduplication run.

Profiles ship with the library.  ``COMPAT`` keeps keys and ids compatible
with tables already published: the literal normalization, 65,536 hashed
feature slots and four single-hash LSH tables.  ``SCALE`` is meant for whole crawls: the
intended normalization, unfolded 64-bit shingle hashes and 16 bands of 4 rows.
Neither profile caps files or documents; the caps exist for parity runs only.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class DedupProfile:
    crawl_id: str = "CC-MAIN-2026-13"
    min_chars: int = 200
    max_chars: int = 4000
    normalization: str = "literal"  # "literal" or "intended"
    min_token_len: int = 2
    shingle_size: int = 2
    # None keeps the full 64-bit shingle hash (no folding into slots).
    num_features: int | None = 1 << 16
    bands: int = 4
    rows_per_band: int = 1
    max_distance: float = 0.25
    # "lsh": banded MinHash candidates checked exactly; "exact": prefix
    # filtering over unfolded shingle hashes, which finds every pair.
    pair_search: str = "exact"
    seed: int = 42
    # Optional caps; None means every document takes part.
    max_docs_per_file: int | None = None
    max_docs: int | None = None
    # Largest group a similarity self-join handles in one tile; bigger
    # groups (hot LSH buckets, common shingles) are split into tiles.
    tile_rows: int = 2000
    preview_chars: int = 140
    dedup_method: str = "exact_plus_minhash"

    @property
    def num_hashes(self) -> int:
        return self.bands * self.rows_per_band

    def with_(self, **changes) -> "DedupProfile":
        return replace(self, **changes)


COMPAT = DedupProfile()

SCALE = DedupProfile(
    normalization="intended",
    num_features=None,
    bands=16,
    rows_per_band=4,
    pair_search="lsh",
)

# The scale profile with the exact pair search of the compat profile.
SCALE_EXACT = SCALE.with_(pair_search="exact")
