"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A license notice. Phrases in [brackets] are mandatory; the first sets the match position."""

    name: str
    label: str
    wording: str


# Names that are enough to identify a license anywhere in a text.
BASE_TEMPLATES = (
    Template("mit-name", "mit", "[MIT License]"),
    Template("apache-name", "apache", "[Apache License]"),
    Template("gpl-name", "gpl", "[General Public License]"),
)

# Opening sentences and short notices of widely used public licenses.
NOTICE_TEMPLATES = (
    Template(
        "mit-grant",
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this"
        " software and associated documentation files (the Software), to deal in the Software"
        " [without restriction]",
    ),
    Template("apache-link", "apache", "www.[apache.org/licenses]/LICENSE-2.0"),
    Template(
        "gpl-header",
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms"
        " of the [GNU General Public License] as published by the Free Software Foundation",
    ),
    Template("lgpl-name", "lgpl", "GNU [Lesser General Public License]"),
    Template("agpl-name", "agpl", "GNU [Affero General Public License]"),
    Template("mpl-name", "mpl", "[Mozilla Public License]"),
    Template("epl-name", "epl", "[Eclipse Public License]"),
    Template("boost-name", "boost", "[Boost Software License]"),
    Template(
        "bsd-grant",
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification,"
        " [are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc-grant",
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose"
        " [with or without fee] is hereby granted",
    ),
    Template(
        "zlib-grant",
        "zlib",
        "[Permission is granted to anyone] to use this software for any purpose, including"
        " commercial applications, and to alter it and [redistribute it freely]",
    ),
    Template(
        "unlicense-grant",
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0-notice", "cc0", "[CC0 1.0]"),
    Template("cc-by-notice", "cc-by", "[CC BY 4.0]"),
    Template("cc-by-name", "cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-sa-notice", "cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa-name", "cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nc-notice", "cc-by-nc", "[CC BY-NC]"),
    Template(
        "cc-by-nc-name", "cc-by-nc", "[Creative Commons Attribution-NonCommercial]"
    ),
    Template("cc-by-nd-notice", "cc-by-nd", "[CC BY-ND]"),
    Template(
        "cc-by-nd-name", "cc-by-nd", "[Creative Commons Attribution-NoDerivatives]"
    ),
    Template("reserved-notice", "all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES
