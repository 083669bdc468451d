"""Templates for detecting common license notices."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Matches a word in lowercased text: a run of digits, letters and non-ASCII characters.
WORD_PATTERN = "[0-9a-z\x80-\U0010ffff]+"


def tokenize(text: str) -> list[str]:
    """Split a notice or phrase into lowercase words."""
    return re.findall(WORD_PATTERN, text.lower())


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice with its ``label`` and the key phrases that every match must contain.

    Matching is fuzzy: one word in five may be missing, and words may be offset by one position for every
    eight words in the notice. A notice of up to four words must therefore match exactly.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.words:
            raise ValueError(f"the notice for {self.label} has no words")

    @property
    def words(self) -> list[str]:
        """The tokenized notice text."""
        return tokenize(self.text)

    @property
    def allowed_misses(self) -> int:
        """The maximum number of template words that may be missing from a match."""
        return len(self.words) // 5

    @property
    def slack(self) -> int:
        """The maximum offset of a word from its expected position, allowing for insertions and deletions."""
        return len(self.words) // 8


# Short phrases that match regardless of the surrounding text.
BASE_TEMPLATES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# Names and standard notices of common licenses, using the official wording.
TEMPLATES = (
    *BASE_TEMPLATES,
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License 2.0"),
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenseTemplate(
        "apache-2.0", "SPDX-License-Identifier: Apache-2.0", ("Apache-2.0",)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate(
        "gpl-2.0",
        "GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
        "version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, either "
        "version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        ("for any purpose", "is hereby granted"),
    ),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
        ("Permission is hereby granted", "free of charge"),
    ),
    LicenseTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)
