"""Sample schema definitions: ordered feature columns, label column and field delimiter."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Grades are used as class indices, so this also bounds the size of every class histogram.
MAX_GRADE = 99
# Columns added by parsing, oversampling and scoring.
RESERVED_NAMES = frozenset(
    {"object_key", "line_no", "line_text", "fault", "copy_no", "prediction"}
)


@dataclass(frozen=True)
class SampleSchema:
    """Positional schema for samples. Column names are never inferred from file headers."""

    features: tuple[str, ...]
    label: str | None = "quality"
    delimiter: str = ";"

    def __post_init__(self) -> None:
        object.__setattr__(self, "features", tuple(self.features))
        if not self.features:
            raise ValueError("a sample needs at least one feature")
        names = {name.lower() for name in self.columns}
        if len(names) != len(self.columns):
            raise ValueError(f"column names must differ: {self.columns}")
        if names & RESERVED_NAMES:
            raise ValueError(
                f"these column names are reserved: {sorted(names & RESERVED_NAMES)}"
            )
        if (
            len(self.delimiter) != 1
            or self.delimiter.isalnum()
            or self.delimiter in '+-."'
        ):
            raise ValueError(f"{self.delimiter!r} cannot separate numbers")

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature columns, followed by the label column if there is one."""
        return self.features if self.label is None else (*self.features, self.label)

    def without_label(self) -> SampleSchema:
        """Return a copy of this schema for unlabeled samples."""
        return replace(self, label=None)


# Laboratory measurements of a wine, in input file column order.
WINE = SampleSchema(
    features=(
        "fixed_acidity",
        "volatile_acidity",
        "citric_acid",
        "residual_sugar",
        "chlorides",
        "free_sulfur_dioxide",
        "total_sulfur_dioxide",
        "density",
        "ph",
        "sulphates",
        "alcohol",
    ),
    label="quality",
)
