"""Built-in templates for licence texts, notices and names, keyed by SPDX identifier."""

import re
from importlib.resources import files
from typing import NamedTuple


class Template(NamedTuple):
    """One text variant of a licence. ``terms`` is one of ``TERMS``, and ``kind`` is text, notice or name."""

    license: str
    terms: str
    text: str
    kind: str = "text"


# Ordered from least to most restrictive. A declared licence without a template is classified as unknown.
TERMS = ("public_domain", "permissive", "copyleft", "restricted", "unknown", "reserved")

# Matches an identifier or name with a version suffix. Group 1 captures the licence family, such as GPL.
VERSIONED_NAME_PATTERN = r"^(.*?)(?:-| [Vv]ersion | )[0-9.]+(?:-Perl)?$"
# Family names with fewer words, such as CC BY, only match as part of a notice.
MIN_NAME_WORDS = 3

RIGHTS_RESERVED_TEXT = "All rights reserved"

# SPDX identifier -> (terms, *names used in notices).
LICENSE_NAMES = {
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License version 3",
        "GNU AGPL version 3",
    ),
    "Apache-2.0": ("permissive", "Apache License Version 2.0", "Apache 2.0 License"),
    "Artistic-1.0-Perl": ("permissive", "Artistic License 1.0"),
    "Artistic-2.0": ("permissive", "Artistic License 2.0"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "2-Clause BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "3-Clause BSD License"),
    "BSL-1.0": ("permissive", "Boost Software License Version 1.0"),
    "CC-BY-4.0": ("permissive", "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-NC-4.0": (
        "restricted",
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        "restricted",
        "CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        "restricted",
        "CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-ND-4.0": (
        "restricted",
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    "CC0-1.0": ("public_domain", "CC0 1.0 Universal", "Creative Commons Zero 1.0"),
    "EPL-1.0": ("copyleft", "Eclipse Public License 1.0"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "GFDL-1.2": ("copyleft", "GNU Free Documentation License Version 1.2"),
    "GFDL-1.3": ("copyleft", "GNU Free Documentation License Version 1.3"),
    "GPL-1.0": ("copyleft", "GNU General Public License version 1"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License version 2",
        "GNU GPL version 2",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License version 3",
        "GNU GPL version 3",
    ),
    "ISC": ("permissive", "ISC License"),
    "LGPL-2.0": ("copyleft", "GNU Library General Public License version 2"),
    "LGPL-2.1": (
        "copyleft",
        "GNU Lesser General Public License version 2.1",
        "GNU LGPL version 2.1",
    ),
    "LGPL-3.0": (
        "copyleft",
        "GNU Lesser General Public License version 3",
        "GNU LGPL version 3",
    ),
    "MIT": ("permissive", "MIT License"),
    "MPL-1.1": ("copyleft", "Mozilla Public License Version 1.1"),
    "MPL-2.0": ("copyleft", "Mozilla Public License Version 2.0"),
    "Unlicense": ("public_domain",),
    "Zlib": ("permissive", "zlib License"),
}

# Package directories with the official licence texts and headers. Files are named by SPDX identifier.
TEMPLATE_DIRS = {"text": "license_texts", "notice": "license_headers"}


def default_templates() -> list[Template]:
    """Build name and notice templates for each licence, plus its standard header and full text where bundled.

    An unversioned name or notice maps to the licence family, to avoid guessing a version. "All rights reserved"
    directly before a licence text belongs to the copyright line, so it is matched as part of that licence.
    """
    templates = [
        Template(
            "LicenseRef-All-Rights-Reserved", "reserved", RIGHTS_RESERVED_TEXT, "notice"
        )
    ]
    for spdx_id, (terms, *names) in LICENSE_NAMES.items():
        templates += _name_and_notice_templates(spdx_id, terms, names, names)
        for kind, directory in TEMPLATE_DIRS.items():
            if (file := files(__package__) / directory / f"{spdx_id}.txt").is_file():
                variants = (
                    prefix + file.read_text("utf-8")
                    for prefix in ("", f"{RIGHTS_RESERVED_TEXT}.\n\n")
                )
                templates += [Template(spdx_id, terms, text, kind) for text in variants]
        if family_match := re.match(VERSIONED_NAME_PATTERN, spdx_id):
            family_names = [
                match[1]
                for name in names
                if (match := re.match(VERSIONED_NAME_PATTERN, name))
            ]
            standalone_names = [
                name
                for name in family_names
                if len(re.split("[ -]", name)) >= MIN_NAME_WORDS
            ]
            templates += _name_and_notice_templates(
                family_match[1], terms, standalone_names, family_names
            )
    return list(dict.fromkeys(templates))


def _name_and_notice_templates(
    license: str, terms: str, standalone_names: list[str], notice_names: list[str]
) -> list[Template]:
    notices = [
        Template(license, terms, f"Licensed under the {name}", "notice")
        for name in notice_names
    ]
    return [
        Template(license, terms, name, "name") for name in standalone_names
    ] + notices
