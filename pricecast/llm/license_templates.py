"""Templates for the license scanner, using the standard wording of each notice."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Template:
    """A license notice's ``text`` and the key ``phrases`` in it that must match word for word.

    A template without phrases is literal: its entire text must match.
    """

    label: str
    text: str
    phrases: tuple[str, ...] = ()


LITERAL_PHRASES = (
    Template("cc-by", "CC BY"),
    Template("gpl", "General Public License"),
    Template("reserved", "All rights reserved"),
)

NOTICES = (
    Template(
        "agpl-3.0",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    Template(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("Redistribution and use in source and binary forms", "are permitted"),
    ),
    Template(
        "cc-by-4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution 4.0",),
    ),
    Template("cc-by-nc", "under CC BY-NC", ("CC BY-NC",)),
    Template("cc-by-nd", "under CC BY-ND", ("CC BY-ND",)),
    Template("cc-by-sa", "under CC BY-SA", ("CC BY-SA",)),
    Template("cc0-1.0", "CC0 1.0 Universal", ("CC0 1.0",)),
    Template(
        "gpl-2.0",
        "under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-2.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        ("GNU General Public License", "version 2"),
    ),
    Template(
        "gpl-3.0",
        "under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        ("GNU General Public License", "version 3"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("with or without fee is hereby granted",),
    ),
    Template(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    Template("mit", "under the MIT License", ("MIT License",)),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        ("Permission is hereby granted", "free of charge"),
    ),
    Template(
        "mpl-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)
