"""Reference license notices and phrases used for license detection."""

import re
from dataclasses import dataclass

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseNotice:
    """A common license notice template. Phrases in [brackets] must match word for word."""

    label: str
    wording: str

    @property
    def words(self) -> list[str]:
        return tokenize_words(self.wording)

    @property
    def key_phrases(self) -> list[tuple[str, int]]:
        """Return each required phrase with its word offset in the notice."""
        return [
            (
                " ".join(tokenize_words(match[1])),
                len(tokenize_words(self.wording[: match.start()])),
            )
            for match in re.finditer(r"\[(.+?)\]", self.wording)
        ]


def tokenize_words(text: str) -> list[str]:
    """Split text into runs of letters and digits, lowercasing ASCII letters only."""
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


# Phrases that identify a license wherever they appear in a document.
LICENSE_NAME_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Short notices and opening clauses from the public texts of common licenses.
LICENSE_NOTICES = (
    LicenseNotice("mit", "[under the MIT License]"),
    LicenseNotice(
        "mit",
        "Permission is hereby granted, [free of charge], to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    LicenseNotice("apache-2", "[Apache License, Version 2]"),
    LicenseNotice(
        "apache-2",
        "a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    LicenseNotice("gpl-2", "[GNU General Public License], [version 2]"),
    LicenseNotice("gpl-3", "[GNU General Public License], [version 3]"),
    *(
        LicenseNotice(
            label,
            f"under the terms of the [GNU {name}] as published by the Free Software Foundation, "
            f"either [version {version}] of the License",
        )
        for label, name, version in [
            ("gpl-2", "General Public License", "2"),
            ("gpl-3", "General Public License", "3"),
            ("lgpl-2.1", "Lesser General Public License", "2.1"),
            ("lgpl-3", "Lesser General Public License", "3"),
            ("agpl-3", "Affero General Public License", "3"),
        ]
    ),
    LicenseNotice(
        "bsd",
        "Redistribution and use in [source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    LicenseNotice(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any "
        "[purpose with or without fee] is hereby granted",
    ),
    LicenseNotice(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2]",
    ),
    LicenseNotice(
        "unlicense",
        "This is [free and unencumbered] software released into the public domain",
    ),
    LicenseNotice("cc-by", "[CC BY 4.0]"),
    LicenseNotice("cc-by", "[Creative Commons Attribution 4.0] International License"),
    LicenseNotice("cc-by-sa", "[CC BY-SA]"),
    LicenseNotice("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    LicenseNotice("cc-by-nc", "[CC BY-NC]"),
    LicenseNotice("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    LicenseNotice("cc0", "[CC0 1.0] Universal"),
    LicenseNotice("all-rights-reserved", "[All rights reserved]"),
)
