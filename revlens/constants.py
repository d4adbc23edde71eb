"""Defaults shared by the labelling, training and scoring jobs."""

from __future__ import annotations

# Word overlap a review must exceed (strictly) to be labelled against its
# business description.
OVERLAP_THRESHOLD = 0.05

# Weak labels of the ad task and the soft targets they train towards.
TRUE_SAMPLING = "True_Sampling"
SOFT_NEGATIVE = "Soft_Negative_Sampling"
HARD_NEGATIVE = "Hard_Negative_Sampling"
SOFT_TARGETS = {TRUE_SAMPLING: 0.6, SOFT_NEGATIVE: 0.2, HARD_NEGATIVE: 0.1}

# A soft target at or above this value counts as a real (truthful) description.
TRUTH_CUTOFF = 0.6
# Score cut-offs swept when evaluating the ad model.
SCORE_CUTOFFS = (0.1, 0.2, 0.3, 0.4, 0.5)
# A score strictly below this cut-off is reported as false advertising.
VERDICT_CUTOFF = 0.4

# Class names for class 0 and class 1 of each task.
AD_CLASSES = ("Fake", "Real")
SARCASM_CLASSES = ("Not_Sarcasm", "Sarcasm")
AD_VERDICTS = ("False_Advertisement", "True_Advertisement")

# Train / test weights and seed of the two tasks.
AD_SPLIT = (0.8, 0.2)
SARCASM_SPLIT = (0.33, 0.67)
SPLIT_SEED = 1234

# Training defaults: sequence length, learning rate, batch size, rounds.
DEFAULT_SEQ_LEN = 64
DEFAULT_LR = 2e-5
DEFAULT_BATCH_SIZE = 128
DEFAULT_EPOCHS = 10
# Length of the hashed feature vectors.
DEFAULT_WIDTH = 1 << 18

# Model names of the two tasks in training configurations.
AD_MODEL_NAME = "bert_siamese"
SARCASM_MODEL_NAME = "bert_sarcasm"

# Scoring endpoints.
SARCASM_ENDPOINT = "/application/srd/"
AD_ENDPOINT = "/application/fead/"

# Probabilities are clipped to this distance from 0 and 1 in log loss.
PROB_EPSILON = 1e-7
