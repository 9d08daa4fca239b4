"""Licence notice templates used by the licence scanner."""

import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

# Applied after ASCII lowercasing, so words consist of digits, letters and any non-ASCII characters.
WORD_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """Template for a licence notice. Phrases in braces are required; other words only contribute to the score."""

    label: str
    wording: str
    is_base: bool = False

    def __post_init__(self):
        if not self.key_phrases() or not all(words for _, words in self.key_phrases()):
            raise ValueError(
                f"the template for {self.label} needs a key phrase in braces"
            )

    def words(self) -> list[str]:
        """Return all words in the notice."""
        return _words(self.wording)

    def key_phrases(self) -> list[tuple[int, list[str]]]:
        """Return the word offset and words of each required phrase."""
        matches = re.finditer(r"\{(.*?)}", self.wording)
        return [
            (len(_words(self.wording[: match.start()])), _words(match[1]))
            for match in matches
        ]


def _words(text: str) -> list[str]:
    return list(
        filter(
            None,
            re.split(
                WORD_SEPARATOR_PATTERN,
                text.translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
            ),
        )
    )


# The names of four licence families, then the standard notices and grant sentences of common licences.
TEMPLATES = (
    LicenseTemplate("gpl", "{GNU General Public License}", is_base=True),
    LicenseTemplate("apache", "{Apache License}", is_base=True),
    LicenseTemplate("cc-by", "{CC BY}", is_base=True),
    LicenseTemplate("mit", "{MIT License}", is_base=True),
    LicenseTemplate("gpl-2.0", "under the {GNU General Public License, version 2}"),
    LicenseTemplate("gpl-3.0", "under the {GNU General Public License, version 3}"),
    LicenseTemplate(
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    LicenseTemplate(
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    LicenseTemplate(
        "lgpl", "under the terms of the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl", "under the terms of the {GNU Affero General Public License}"
    ),
    LicenseTemplate("gfdl", "under the terms of the {GNU Free Documentation License}"),
    LicenseTemplate("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    LicenseTemplate(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License, v. 2.0}"
    ),
    LicenseTemplate("epl", "under the terms of the {Eclipse Public License}"),
    LicenseTemplate(
        "mit-grant",
        "{Permission is hereby granted, free of charge}, to any person {obtaining a copy} of this software",
    ),
    LicenseTemplate(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted}",
    ),
    LicenseTemplate(
        "isc",
        "{Permission to use, copy, modify, and/or distribute} this software for any purpose {with or without fee}",
    ),
    LicenseTemplate(
        "unlicense",
        "This is {free and unencumbered} software released into the {public domain}",
    ),
    LicenseTemplate("cc-by-nc", "under {CC BY-NC}"),
    LicenseTemplate("cc-by-nd", "under {CC BY-ND}"),
    LicenseTemplate("cc-by-sa", "under {CC BY-SA}"),
    LicenseTemplate("cc-by-nc", "under a {Creative Commons Attribution-NonCommercial}"),
    LicenseTemplate("cc-by-nd", "under a {Creative Commons Attribution-NoDerivatives}"),
    LicenseTemplate("cc-by-sa", "under a {Creative Commons Attribution-ShareAlike}"),
    LicenseTemplate("cc0", "{CC0 1.0} Universal"),
    LicenseTemplate("all-rights-reserved", "{All rights reserved}"),
)
