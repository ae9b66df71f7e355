"""Licence notice templates used by the licence scan."""

import re
from dataclasses import dataclass
from itertools import product

# Word characters are ASCII letters and digits, plus any non-ASCII character.
WORD_CHARACTER = "[a-zA-Z0-9\x80-\U0010ffff]"
WORD = f"{WORD_CHARACTER}+"


@dataclass(frozen=True)
class Template:
    """A labelled licence notice. Braces mark key phrases, which a matching text must contain verbatim.

    ``unless`` lists exclusion phrases: a passage that contains one only mentions the licence and does not match.
    """

    label: str
    text: str
    unless: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not any(len(phrase) >= 2 for phrase in self.key_phrases):
            raise ValueError(
                f"The template for {self.label} needs a key phrase of two words or more"
            )

    @property
    def words(self) -> list[str]:
        return _extract_words(self.text)

    @property
    def key_phrases(self) -> list[range]:
        """The range of word positions covered by each key phrase."""
        spans = (match.span() for match in re.finditer(r"\{[^{}]*}", self.text))
        return [
            range(
                len(_extract_words(self.text[:start])),
                len(_extract_words(self.text[:end])),
            )
            for start, end in spans
        ]

    @property
    def vetoes(self) -> list[list[str]]:
        """The tokenized exclusion phrases from ``unless``."""
        return [_extract_words(phrase) for phrase in self.unless]


def _extract_words(text: str) -> list[str]:
    return re.findall(WORD, text.lower())


# Unversioned names of the three most common licence families.
FAMILY_NAMES = (
    Template("mit", "{MIT License}"),
    Template("apache", "{Apache License}"),
    Template("gpl", "{General Public License}"),
)

# The standard notice or opening text of each licence. Licences also reference each other, so a name on its own
# matches only after "under".
NOTICES = (
    Template("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    Template(
        "apache-2.0",
        "{Apache License Version 2.0, January 2004} http://www.apache.org/licenses/ Terms and conditions for use, "
        "reproduction, and distribution",
    ),
    Template("gpl-2.0", "{under} the {GNU General Public License}, {version 2}"),
    Template("gpl-3.0", "{under} the {GNU General Public License}, {version 3}"),
    Template("gpl-2.0", "{GNU General Public License Version 2, June 1991}"),
    Template("gpl-3.0", "{GNU General Public License Version 3, 29 June 2007}"),
    Template("lgpl", "{GNU Lesser General Public License Version 2.1, February 1999}"),
    Template("lgpl", "{GNU Lesser General Public License Version 3, 29 June 2007}"),
    Template("agpl", "{GNU Affero General Public License Version 3, 19 November 2007}"),
    *(
        Template(
            f"gpl-{version}.0",
            "under the terms of the {GNU General Public License} as {published} by the Free Software Foundation, "
            f"either {{version {version}}} of the License",
        )
        for version in (2, 3)
    ),
    Template("lgpl", "{under} the terms of the {GNU Lesser General Public License}"),
    Template("lgpl", "{under} the terms of the {GNU Library General Public License}"),
    Template("gfdl", "under the terms of the {GNU Free Documentation License}"),
    Template(
        "agpl",
        "{under} the terms of the {GNU Affero General Public License}",
        unless=("single combined",),
    ),
    Template("mpl-1.1", "subject to the {Mozilla Public License Version 1.1}"),
    Template(
        "mpl-2.0", "subject to the terms of the {Mozilla Public License}, v. {2.0}"
    ),
    Template("epl", "under the terms of the {Eclipse Public License}"),
    Template("bsl-1.0", "Distributed under the {Boost Software License, Version 1.0}"),
    Template("artistic", "{under the terms of the Artistic License}"),
    Template(
        "artistic",
        "the Copyright Holder maintains some {semblance of artistic control} over the development",
    ),
    Template(
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {without restriction}, '
        "including without limitation the rights to use, copy, modify, merge, publish, distribute",
    ),
    Template(
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, {are permitted} "
        "provided that the following conditions are met",
    ),
    Template(
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    Template(
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    Template("cc0", "{CC0 1.0}"),
    Template("all-rights-reserved", "{All rights reserved}"),
)

# Creative Commons licence abbreviations mapped to their full names.
_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
# SPDX licence identifiers, or their prefixes.
_SPDX_IDS = (
    "mit",
    "apache-2.0",
    "gpl-2.0",
    "gpl-3.0",
    "lgpl",
    "agpl",
    "mpl-2.0",
    "epl",
    "bsd",
    "isc",
    "unlicense",
)
_CREATIVE_COMMONS_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")
# Common licence abbreviations, and the grant phrases in which they appear.
_SHORT_NAMES = {
    "GPLv2": "gpl-2.0",
    "GPL v2": "gpl-2.0",
    "GPL-2.0": "gpl-2.0",
    "GPLv3": "gpl-3.0",
    "GPL v3": "gpl-3.0",
    "GPL-3.0": "gpl-3.0",
    "LGPL": "lgpl",
    "LGPLv2": "lgpl",
    "LGPLv3": "lgpl",
    "AGPL": "agpl",
    "AGPLv3": "agpl",
    "Apache 2.0": "apache-2.0",
    "MPL 2.0": "mpl-2.0",
    "BSD": "bsd",
}
_GRANT_PHRASES = ("under {}", "under the {}", "License: {}", "{} license")

TEMPLATES = (
    *FAMILY_NAMES,
    *NOTICES,
    *(
        Template(f"cc-{short_name}-{version}", text)
        for (short_name, full_name), version in product(
            _CREATIVE_COMMONS.items(), _CREATIVE_COMMONS_VERSIONS
        )
        for text in (
            f"{{CC {short_name} {version}}}",
            f"{{Creative Commons}} {{{full_name} {version}}}",
        )
    ),
    # Use two key phrases, because an expression such as "MIT OR GPL-3.0-only" puts other words between them.
    *(
        Template(label, f"{{SPDX-License-Identifier}}: {{{label}}}")
        for label in _SPDX_IDS
    ),
    *(
        Template(label, f"{{{grant.format(name)}}}")
        for name, label in _SHORT_NAMES.items()
        for grant in _GRANT_PHRASES
    ),
)
