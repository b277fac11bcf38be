"""Text templates for licence detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

# A word is a run of digits, lowercase ASCII letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """A text template that identifies the licence ``label``. Required key phrases are marked with double braces.

    Key phrases must match word for word. The remaining text tolerates some substitutions, deletions and insertions.
    """

    label: str
    text: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(words for _, words in self.key_phrases):
            raise ValueError(
                f"a template of {self.label} needs a key phrase, and each key phrase a word"
            )

    @property
    def words(self) -> tuple[str, ...]:
        return _tokenize(self.text)

    @property
    def key_phrases(self) -> list[tuple[int, tuple[str, ...]]]:
        """The key phrases as ``(offset, words)`` pairs, where ``offset`` is the starting word index in the template."""
        matches = re.finditer(r"(?s)\{\{(.*?)\}\}", self.text)
        return [
            (len(_tokenize(self.text[: match.start()])), _tokenize(match[1]))
            for match in matches
        ]


def _tokenize(text: str) -> tuple[str, ...]:
    return tuple(re.findall(WORD_PATTERN, text.encode().lower().decode()))


# Phrases that identify a licence family.
FAMILY_TEMPLATES = (
    LicenseTemplate("cc-by", "{{CC BY}}"),
    LicenseTemplate("gpl", "{{General Public License}}"),
    LicenseTemplate("reserved", "{{All rights reserved}}"),
)

# One-line statements that name a licence.
STATEMENT_TEMPLATES = (
    LicenseTemplate("agpl-3.0", "{{GNU Affero General Public License}}, {{version 3}}"),
    LicenseTemplate("apache-2.0", "{{Apache License}}, Version {{2.0}}"),
    LicenseTemplate("cc-by", "{{Creative Commons Attribution}}"),
    LicenseTemplate("cc-by-nc", "{{CC BY-NC}}"),
    LicenseTemplate("cc-by-nc", "{{Creative Commons Attribution-NonCommercial}}"),
    LicenseTemplate("cc-by-nd", "{{CC BY-ND}}"),
    LicenseTemplate("cc-by-nd", "{{Creative Commons Attribution-NoDerivatives}}"),
    LicenseTemplate("cc-by-sa", "{{CC BY-SA}}"),
    LicenseTemplate("cc-by-sa", "{{Creative Commons Attribution-ShareAlike}}"),
    LicenseTemplate("cc0-1.0", "{{CC0 1.0}}"),
    LicenseTemplate("gpl-2.0", "{{GNU General Public License}}, {{version 2}}"),
    LicenseTemplate("gpl-3.0", "{{GNU General Public License}}, {{version 3}}"),
    LicenseTemplate(
        "lgpl-2.1", "{{GNU Lesser General Public License}}, {{version 2.1}}"
    ),
    LicenseTemplate("lgpl-3.0", "{{GNU Lesser General Public License}}, {{version 3}}"),
    LicenseTemplate("mit", "{{MIT License}}"),
    LicenseTemplate("mpl-2.0", "{{Mozilla Public License}}, v. {{2.0}}"),
)

# Machine-readable tags in source files.
_SPDX_IDS = (
    "agpl-3.0",
    "apache-2.0",
    "bsd-2-clause",
    "bsd-3-clause",
    "gpl-2.0",
    "gpl-3.0",
    "isc",
    "mit",
    "mpl-2.0",
)
SPDX_TEMPLATES = tuple(
    LicenseTemplate(label, "{{SPDX-License-Identifier: " + label + "}}")
    for label in _SPDX_IDS
)

# Published grant clauses for licences whose text does not include the licence name.
GRANT_TEMPLATES = (
    LicenseTemplate(
        "bsd",
        """{{Redistribution and use in source and binary forms}}, with or without modification, {{are permitted}}
        provided that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution.""",
    ),
    LicenseTemplate(
        "bsd-3-clause",
        """{{Neither the name}} of the copyright holder nor the names of its contributors may be used to
        {{endorse or promote products}} derived from this software without specific prior written permission.""",
    ),
    LicenseTemplate(
        "isc",
        """{{Permission to use, copy, modify}}, and/or distribute this software for any purpose
        {{with or without fee is hereby granted}}, provided that the above copyright notice and this permission notice
        appear in all copies.""",
    ),
    LicenseTemplate(
        "mit",
        """{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software {{without restriction}}, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies
        of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions:""",
    ),
    LicenseTemplate(
        "unlicense",
        """This is {{free and unencumbered software}} released into the {{public domain}}. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    ),
    LicenseTemplate(
        "zlib",
        """{{Permission is granted to anyone}} to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software
        {{must not be misrepresented}}; you must not claim that you wrote the original software.""",
    ),
)

TEMPLATES = FAMILY_TEMPLATES + STATEMENT_TEMPLATES + SPDX_TEMPLATES + GRANT_TEMPLATES
