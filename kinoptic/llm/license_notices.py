"""Default templates for license scanning."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A reference text that identifies the license ``label``.

    A ``phrase`` is too short to be identified by its word set, so it only matches as an exact word sequence.
    """

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    LicenseTemplate("mit", "under the MIT license", phrase=True),
    LicenseTemplate("apache-2", "Apache License, Version 2", phrase=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", phrase=True),
)
# Sentences from the standard notices of common licenses.
NOTICES = (
    LicenseTemplate("agpl-3", "under the GNU Affero General Public License, version 3"),
    LicenseTemplate(
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
        "the License",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate("cc-by", "licensed under a Creative Commons Attribution license"),
    LicenseTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial license",
    ),
    LicenseTemplate(
        "cc-by-nd",
        "licensed under a Creative Commons Attribution-NoDerivatives license",
    ),
    LicenseTemplate(
        "cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike license"
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate("gpl-2", "under the GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "under the GNU General Public License, version 3"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "lgpl-2.1", "under the GNU Lesser General Public License, version 2.1"
    ),
    LicenseTemplate("lgpl-3", "under the GNU Lesser General Public License, version 3"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate("proprietary", "all rights reserved", phrase=True),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)
TEMPLATES = (*PHRASES, *NOTICES)
