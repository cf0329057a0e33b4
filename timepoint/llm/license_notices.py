"""Common licence phrases and notice templates used for licence detection."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A licence notice and the marker phrase (``mark``) that distinguishes it from those of related licences."""

    label: str
    mark: str
    notice: str


# Phrases matched as exact word sequences anywhere in the text, keyed by licence label.
LICENSE_PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}

# Short-form notices and the opening words of standard public licence notices.
LICENSE_TEMPLATES = (
    LicenseTemplate(
        "agpl", "affero", "under the terms of the GNU Affero General Public License"
    ),
    LicenseTemplate(
        "apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseTemplate(
        "bsd",
        "redistribution",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "attribution",
        "This work is licensed under a Creative Commons Attribution License",
    ),
    LicenseTemplate("cc-by-nc", "by nc", "Licensed under CC BY-NC 4.0"),
    LicenseTemplate(
        "cc-by-nc",
        "noncommercial",
        "licensed under a Creative Commons Attribution-NonCommercial License",
    ),
    LicenseTemplate("cc-by-nd", "cc by nd", "Licensed under CC BY-ND 4.0"),
    LicenseTemplate("cc-by-sa", "by sa", "Licensed under CC BY-SA 4.0"),
    LicenseTemplate(
        "cc-by-sa",
        "sharealike",
        "licensed under a Creative Commons Attribution-ShareAlike License",
    ),
    LicenseTemplate("cc0", "cc0", "CC0 1.0 Universal Public Domain Dedication"),
    LicenseTemplate(
        "gpl", "gnu", "This work is licensed under the GNU General Public License"
    ),
    LicenseTemplate(
        "isc",
        "without fee",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate(
        "lgpl", "lesser", "under the terms of the GNU Lesser General Public License"
    ),
    LicenseTemplate("mit", "mit license", "Released under the MIT License"),
    LicenseTemplate(
        "mit",
        "free of charge",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files",
    ),
    LicenseTemplate(
        "mpl-2.0",
        "mozilla",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "unencumbered",
        "This is free and unencumbered software released into the public domain",
    ),
)
