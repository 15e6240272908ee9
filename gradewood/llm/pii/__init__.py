"""Detect and redact personally identifiable information (PII).

High-recall regexes generate candidate spans, gradient-boosted trees score them on format and
context features, and a calibrated threshold per kind determines which are redacted. Inference is a
single column expression, with no shuffle or Python UDF.
"""

from gradewood.llm.pii.candidates import KINDS
from gradewood.llm.pii.examples import starter_examples
from gradewood.llm.pii.model import SpanModel, fit_span_model
from gradewood.llm.pii.redaction import find_personal_data

__all__ = [
    "KINDS",
    "SpanModel",
    "find_personal_data",
    "fit_span_model",
    "starter_examples",
]
