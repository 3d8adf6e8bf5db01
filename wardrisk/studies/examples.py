"""Example of a custom study defined in JSON: early kidney injury in heart failure."""

from importlib.resources import files

from wardrisk.studies.definition import Study

HEART_FAILURE = Study.from_json(
    (files(__package__) / "heart_failure.json").read_text(encoding="utf-8")
)
