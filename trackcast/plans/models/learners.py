"""Model hyperparameters for all studies."""

from trackcast.learning.boosting import (
    BoostedTrees,
    HistogramBoosting,
    LeafLimitedBoosting,
)
from trackcast.learning.forest import RandomForest, RandomizedForest
from trackcast.learning.resumable import ResumableBoosting
from trackcast.learning.stacking import Stack
from trackcast.plans.songs import FOLDS

BASELINE_LEARNERS = {
    "forest": RandomForest(trees=100, depth=20),
    "boosted": BoostedTrees(trees=100, depth=6, rate=0.1),
}

RESUMABLE_LEARNER = ResumableBoosting(trees=100, depth=6, rate=0.1)

MARKET_LEARNERS = {
    "forest": RandomForest(trees=100, depth=15),
    "boosted": BoostedTrees(trees=1000, depth=8, rate=0.03),
    "leafwise": LeafLimitedBoosting(trees=1000, depth=8, rate=0.03),
}

AUDIO_LEARNERS = {
    "forest": RandomForest(trees=150, depth=18),
    "randomized_forest": RandomizedForest(trees=150, depth=18),
    "boosted": BoostedTrees(trees=1500, depth=9, rate=0.02, subsample=0.8),
    "histogram": HistogramBoosting(trees=1000, depth=10, rate=0.02),
}

AUDIO_STACK = Stack(
    AUDIO_LEARNERS, LeafLimitedBoosting(trees=300, depth=5, rate=0.05), FOLDS
)

REPORT_LEARNER = BoostedTrees(trees=500, depth=8, rate=0.05)
