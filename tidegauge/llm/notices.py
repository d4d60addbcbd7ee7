"""Default notice templates for the license scanner."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A notice's standard text and required phrases. By default, the full text is required."""

    label: str
    text: str
    phrases: tuple[str, ...] = ()


# Phrases that identify a license family wherever they appear.
BASE_TEMPLATES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

# License names used in one-line notices, keyed by lowercase SPDX identifier.
_LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License"],
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause"],
    "bsl-1.0": ["Boost Software License"],
    "cc-by-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "cc0-1.0": ["CC0 1.0"],
    "epl": ["Eclipse Public License"],
    "gfdl": ["GNU Free Documentation License"],
    "gpl-2.0": ["GNU General Public License, version 2"],
    "gpl-3.0": ["GNU General Public License, version 3"],
    "lgpl": ["GNU Lesser General Public License"],
    "mit": ["MIT License"],
    "mpl": ["Mozilla Public License"],
}

# Opening sentences of licenses that are usually quoted rather than named.
_OPENING_TEMPLATES = (
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms"),
    ),
    *(
        Template(
            f"gpl-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU General Public License as published by the Free Software Foundation,"
            f" either version {version} of the License, or (at your option) any later version",
            ("GNU General Public License", f"version {version} of the License"),
        )
        for version in (2, 3)
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
        ("permission to use", "with or without fee"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        " software and associated documentation files",
        ("permission is hereby granted", "free of charge"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
)

TEMPLATES = (
    *BASE_TEMPLATES,
    *(
        Template(label, f"Licensed under the {name}", (name,))
        for label, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *_OPENING_TEMPLATES,
)
