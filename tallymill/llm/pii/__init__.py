"""Detection and redaction of personally identifiable information (PII).

Four strict regex `patterns` produce the base spans. A semi-Markov conditional random field (`crf`) then scores
candidate `segments` of the remaining text to detect entities that no single pattern can express.
"""

from tallymill.llm.pii.scanning import (
    Detector,
    default_detector,
    find_personal_data,
    redact_personal_data,
)

__all__ = ["Detector", "default_detector", "find_personal_data", "redact_personal_data"]
