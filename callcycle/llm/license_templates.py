"""Default templates for license detection."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa

from callcycle.llm.words import LETTERS_AND_DIGITS, split_words


@dataclass(frozen=True)
class LicenseTemplate:
    """A text pattern that identifies a license.

    Attributes:
        words: The template text, tokenized the same way as documents.
        key_phrases: The word position ranges of the phrases that a document must contain verbatim.
    """

    name: str
    label: str
    words: tuple[str, ...]
    key_phrases: tuple[range, ...]

    @classmethod
    def parse(cls, name: str, label: str, text: str) -> LicenseTemplate:
        """Parse template text with one or more key phrases marked by square brackets."""
        parts = re.split(r"\[(.*?)\]", text, flags=re.DOTALL)
        words, offsets = split_words(pa.array(parts), LETTERS_AND_DIGITS)
        key_phrases = tuple(range(*offsets[n : n + 2]) for n in range(1, len(parts), 2))
        if not key_phrases or not all(key_phrases):
            raise ValueError(f"{name} needs key phrases of at least one word each")
        return cls(name, label, tuple(words.to_pylist()), key_phrases)


def _templates(kind: str, texts: dict[str, str]) -> tuple[LicenseTemplate, ...]:
    return tuple(
        LicenseTemplate.parse(f"{label} {kind}", label, text)
        for label, text in texts.items()
    )


# Phrases that match wherever they appear verbatim.
BASE_TEMPLATES = _templates(
    "phrase",
    {
        "mit": "[under the MIT License]",
        "apache-2": "[Apache License, Version 2]",
        "cc-by-nc": "[CC BY-NC]",
    },
)

# References to licenses by name.
_MENTIONS = {
    "agpl-3": "[GNU Affero General Public License] [version 3]",
    "all-rights-reserved": "[All rights reserved]",
    "cc-by-nc": "[Creative Commons Attribution-NonCommercial]",
    "cc-by-nd": "[CC BY-ND]",
    "cc-by-sa": "[CC BY-SA]",
    "cc0": "[CC0 1.0]",
    "gpl-2": "[GNU General Public License] [version 2]",
    "gpl-3": "[GNU General Public License] [version 3]",
    "lgpl": "[GNU Lesser General Public License]",
    "mpl-2": "[Mozilla Public License] [2.0]",
}

# SPDX identifiers used in source file license tags.
_SPDX_IDENTIFIERS = {
    "agpl-3": "AGPL-3.0",
    "apache-2": "Apache-2.0",
    "bsd": "BSD",
    "gpl-2": "GPL-2.0",
    "gpl-3": "GPL-3.0",
    "isc": "ISC",
    "lgpl": "LGPL",
    "mit": "MIT",
    "mpl-2": "MPL-2.0",
}

# Grant clauses for licenses whose text doesn't include the license name.
_GRANTS = {
    "bsd": """[Redistribution and use in source and binary forms], with or without modification,
        [are permitted] provided that the following conditions are met: Redistributions of source
        code [must retain] the above copyright notice, this list of conditions and the following
        disclaimer.""",
    "isc": """[Permission to use, copy, modify], and/or distribute this software for any purpose
        [with or without fee is hereby granted], provided that the above copyright notice and this
        permission notice appear in all copies.""",
    "mit": """[Permission is hereby granted, free of charge], to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        [without restriction], including without limitation the rights to use, copy, modify, merge,
        publish, distribute, [sublicense], and/or sell copies of the Software""",
    "unlicense": """This is [free and unencumbered software] released into the [public domain].
        Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software""",
    "zlib": """[Permission is granted to anyone] to use this software for any purpose, [including
        commercial applications], and to alter it and redistribute it freely, subject to the
        following restrictions: The origin of this software [must not be misrepresented]""",
}

TEMPLATES = (
    *BASE_TEMPLATES,
    *_templates("mention", _MENTIONS),
    *_templates(
        "tag",
        {k: f"[SPDX-License-Identifier: {v}]" for k, v in _SPDX_IDENTIFIERS.items()},
    ),
    *_templates("grant", _GRANTS),
)
