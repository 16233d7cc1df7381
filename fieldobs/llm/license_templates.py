"""Default license text and notice templates for license scanning, and a loader for custom templates."""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files
from pathlib import Path

# Ordered from most to least restrictive. "reserved" comes last because any license grant overrides it.
CATEGORIES = (
    "non-commercial",
    "no-derivatives",
    "copyleft",
    "other",
    "permissive",
    "public-domain",
    "reserved",
)


@dataclass(frozen=True)
class Template:
    license: str
    category: str
    text: str


def read_templates(directory: str, category: str = "other") -> list[Template]:
    """Load each ``.txt`` file in a directory (e.g. the SPDX license list) as a template named after the file."""
    return [
        Template(path.stem, category, path.read_text("utf-8"))
        for path in sorted(Path(directory).glob("*.txt"))
    ]


# Maps each SPDX identifier (or license family, if unversioned) to its category and the names used in notices.
_NAMES = {
    "MIT": ("permissive", "MIT License"),
    "ISC": ("permissive", "ISC License"),
    "Apache": ("permissive", "Apache License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD": ("permissive", "BSD License"),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "GPL": ("copyleft", "GNU General Public License", "GNU GPL", "GPL"),
    "GPL-2.0": (
        "copyleft",
        "GNU General Public License, version 2",
        "GPLv2",
        "GPL v2",
        "GPL-2.0",
    ),
    "GPL-3.0": (
        "copyleft",
        "GNU General Public License, version 3",
        "GPLv3",
        "GPL v3",
        "GPL-3.0",
    ),
    "LGPL": ("copyleft", "GNU Lesser General Public License", "GNU LGPL", "LGPL"),
    "LGPL-2.1": ("copyleft", "GNU Lesser General Public License, version 2.1"),
    "LGPL-3.0": ("copyleft", "GNU Lesser General Public License, version 3"),
    "AGPL-3.0": (
        "copyleft",
        "GNU Affero General Public License",
        "AGPLv3",
        "GNU AGPL",
        "AGPL",
    ),
    "GFDL": ("copyleft", "GNU Free Documentation License", "GFDL"),
    "MPL": ("copyleft", "Mozilla Public License"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ),
    "EPL": ("copyleft", "Eclipse Public License"),
    "EPL-2.0": ("copyleft", "Eclipse Public License 2.0"),
    "CC0-1.0": (
        "public-domain",
        "CC0 1.0",
        "Creative Commons Zero",
        "Creative Commons CC0 1.0",
    ),
    "Unlicense": ("public-domain", "Unlicense"),
}

# Creative Commons licenses, keyed by condition code.
_CREATIVE_COMMONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-ND": ("no-derivatives", "Attribution-NoDerivatives"),
    "BY-NC": ("non-commercial", "Attribution-NonCommercial"),
    "BY-NC-SA": ("non-commercial", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("non-commercial", "Attribution-NonCommercial-NoDerivatives"),
}

# Maps each Creative Commons version to the suffix used in its full title.
_EDITIONS = {
    "2.0": "Generic",
    "2.5": "Generic",
    "3.0": "Unported",
    "4.0": "International",
}

# SPDX identifier prefixes per category, used as a fallback for identifiers without a template.
_FAMILY_PATTERNS = {
    "non-commercial": "CC-BY-NC|PolyForm-Noncommercial",
    "no-derivatives": "CC-BY-ND",
    "copyleft": "AGPL|CC-BY-SA|CDDL|CPL|EPL|EUPL|GFDL|GPL|LGPL|MPL|MS-RL|ODbL|OFL|OSL|SSPL",
    "permissive": "0BSD|AFL|Apache|BSD|CC-BY|MIT|NCSA|PostgreSQL|PSF|Python|UPL|X11|Zlib",
    "public-domain": "CC-PDDC|PDDL",
}

# Phrases that precede the license name in a notice.
_NOTICE_PREFIXES = (
    "licensed under",
    "under the",
    "under a",
    "terms of the",
    "License:",
)

# Standard text of short licenses (up to the disclaimer) and standard headers of long licenses.
_BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
materials provided with the distribution."""

_GNU_HEADER = """is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation; either version {} of the License, or (at your option) any
later version."""

_TEXTS = {
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD-2-Clause": _BSD_2_CLAUSE,
    "BSD-3-Clause": f"""{_BSD_2_CLAUSE} 3. Neither the name of the copyright holder nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at""",
    "GPL-2.0": _GNU_HEADER.format("General", "2"),
    "GPL-3.0": _GNU_HEADER.format("General", "3"),
    "LGPL-2.1": _GNU_HEADER.format("Lesser General", "2.1"),
    "LGPL-3.0": _GNU_HEADER.format("Lesser General", "3"),
    "AGPL-3.0": _GNU_HEADER.format("Affero General", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
        the MPL was not distributed with this file, You can obtain one at""",
    "Unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
}


def family_category(spdx_id: str) -> str:
    """Infer the category of an SPDX identifier from its prefix, defaulting to "other"."""
    matches = (
        name
        for name, prefixes in _FAMILY_PATTERNS.items()
        if re.match(rf"(?i)(?:{prefixes})(?:-|\Z)", spdx_id)
    )
    return next(matches, "other")


def _build_notices(names: list[str]) -> list[str]:
    return [f"{prefix} {name}" for prefix in _NOTICE_PREFIXES for name in names]


def _creative_commons_templates() -> Iterator[Template]:
    """Yield notice, URL and title templates. The legal codes are nearly identical, so they are matched by title."""
    for code, (category, conditions) in _CREATIVE_COMMONS.items():
        legacy_spelling = conditions.replace("NoDerivatives", "NoDerivs").replace(
            "ShareAlike", "Share Alike"
        )
        spellings = dict.fromkeys([conditions, legacy_spelling])
        unversioned = [
            f"CC {code}",
            *(f"Creative Commons {spelling}" for spelling in spellings),
        ]
        yield from (
            Template(f"CC-{code}", category, text)
            for text in _build_notices(unversioned)
        )
        for version, edition in _EDITIONS.items():
            spdx_id = f"CC-{code}-{version}"
            titles = [f"{spelling} {version}" for spelling in spellings]
            texts = _build_notices(
                [
                    f"CC {code} {version}",
                    *(f"Creative Commons {title}" for title in titles),
                ]
            )
            texts += [f"Creative Commons {title} {edition}" for title in titles]
            texts += [f"Creative Commons Legal Code {title}" for title in titles]
            texts.append(f"creativecommons.org/licenses/{code}/{version}")
            yield from (Template(spdx_id, category, text) for text in texts)
    for text in ("marked with CC0 1.0", "creativecommons.org/publicdomain/zero/1.0"):
        yield Template("CC0-1.0", "public-domain", text)


def _load_full_text_templates() -> Iterator[Template]:
    """Load the full text of long licenses from package data, which has one directory per category."""
    for category_dir in sorted(
        (files(__package__) / "license_texts").iterdir(), key=str
    ):
        for file in sorted(category_dir.iterdir(), key=str):
            yield Template(
                file.name.removesuffix(".txt"),
                category_dir.name,
                file.read_text("utf-8"),
            )


def _default_templates() -> Iterator[Template]:
    for spdx_id, (category, *names) in _NAMES.items():
        yield from (Template(spdx_id, category, text) for text in _build_notices(names))
    yield from _creative_commons_templates()
    yield from _load_full_text_templates()
    yield from (
        Template(spdx_id, _NAMES[spdx_id][0], text) for spdx_id, text in _TEXTS.items()
    )
    yield Template("All-Rights-Reserved", "reserved", "All rights reserved")


DEFAULT_TEMPLATES = tuple(_default_templates())
