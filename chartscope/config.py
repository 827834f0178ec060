"""Default parameters of the genre study.

These are the study's published constants; every operator takes them as keyword arguments
so that other studies can change them.
"""

# Placeholder tag list for a track whose lookup gave no usable tags.
PLACEHOLDER_TAG = "---"

# Number of equal-count buckets that areas are cut into.
BUCKETS = 15

# Adjacent buckets merged into one tier.
BUCKETS_PER_TIER = 3

# Tiers shown in the comparison matrix.
MATRIX_TIERS = 5

# Chart pages counted per area; the tenth page is never used.
MAX_PAGES = 9

# Tracks on a full chart page.
PAGE_SIZE = 50

# Genres listed per tier, and genres per tier that enter the comparison matrix.
TOP_GENRES = 15
MATRIX_TOP = 10

# Year of the long indicator export that the study uses.
PANEL_PERIOD = "2017"

# Terms that the curated vocabulary adds to the genre list and takes out of it.
EXTRA_TERMS = ("rnb", "rock n roll", "Soundtrack / Acoustic")
EXCLUDED_TERMS = ("Noise", "Spoken-Word")
