"""Templates for the licence names and standard notices that the `licenses` module detects."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A licence `text` and the `label` assigned to documents that match it.

    Each of the `key_phrases` must appear verbatim; the other words may be partly missing or slightly out of
    position. Without key phrases, the whole text must appear verbatim. A perfect match scores `confidence`.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()
    confidence: float = 1.0


# Names that identify a licence family anywhere in a document. A mention is weaker evidence than a notice.
NAME_TEMPLATES = (
    Template("gpl", "GNU General Public License", confidence=0.5),
    Template("apache", "Apache License", confidence=0.5),
    Template("cc-by", "CC BY", confidence=0.5),
    Template("mit", "MIT License", confidence=0.5),
)

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the {name} as published by the"
    " Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)

# Official notices published by the licence stewards, and commonly used short forms.
NOTICE_TEMPLATES = (
    *[
        Template(
            label,
            notice_format.format(name=name, version=version),
            (name, f"version {version}"),
        )
        for label, name, version in _GNU_LICENSES
        for notice_format in (
            _GNU_NOTICE,
            "licensed under the {name}, version {version}",
        )
    ],
    *[
        Template(
            f"cc-by-{terms.lower()}-4.0",
            f"Licensed under CC BY-{terms} 4.0",
            (f"CC BY-{terms} 4.0",),
        )
        for terms in ("SA", "ND", "NC", "NC-SA", "NC-ND")
    ],
    Template(
        "cc-by-4.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        ("Creative Commons Attribution 4.0",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction',
        ("Permission is hereby granted", "free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
        " that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is"
        " hereby granted",
        ("with or without fee", "hereby granted"),
    ),
    Template(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("unencumbered software", "public domain"),
    ),
    Template(
        "all-rights-reserved",
        "All rights reserved",
        ("All rights reserved",),
        confidence=0.25,
    ),
)
