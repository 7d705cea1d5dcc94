"""License text templates: notices, SPDX tags, and excerpts from public licenses."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text to match, the license it identifies, and that license's category (`terms`)."""

    license: str
    terms: str
    text: str
    # Three or more words of the text that must match exactly, such as the version clause.
    required: str = ""


# In ascending precedence. Any license that grants rights overrides a bare "all rights reserved".
LICENSE_CATEGORIES = ("reserved", "permissive", "copyleft", "restricted")

# Phrases that precede a license name in a notice.
_NOTICE_PREFIXES = (
    *("under", "under a", "under the", "licensed under the", "released under the"),
    *("terms of the", "governed by the"),
)
# Creative Commons condition code -> (category, full name).
_CC_CONDITIONS = {
    "BY": ("permissive", "Attribution"),
    "BY-SA": ("copyleft", "Attribution-ShareAlike"),
    "BY-NC": ("restricted", "Attribution-NonCommercial"),
    "BY-ND": ("restricted", "Attribution-NoDerivatives"),
    "BY-NC-SA": ("restricted", "Attribution-NonCommercial-ShareAlike"),
    "BY-NC-ND": ("restricted", "Attribution-NonCommercial-NoDerivatives"),
}
# GNU license identifier -> (name, version, release date).
_GNU_LICENSES = {
    "GPL-1.0": ("General Public", "1", "February 1989"),
    "GPL-2.0": ("General Public", "2", "June 1991"),
    "GPL-3.0": ("General Public", "3", "29 June 2007"),
    "LGPL-2.0": ("Library General Public", "2", "June 1991"),
    "LGPL-2.1": ("Lesser General Public", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public", "3", "19 November 2007"),
    "GFDL-1.2": ("Free Documentation", "1.2", "November 2002"),
    "GFDL-1.3": ("Free Documentation", "1.3", "3 November 2008"),
}


def _gnu_names(spdx_id: str, name: str, version: str) -> list[str]:
    full = f"GNU {name} License"
    short = spdx_id.partition("-")[0]
    prefixes = (
        f"{full}, version ",
        f"{full} v",
        f"GNU {short} version ",
        f"GNU {short} v",
        f"{short}v",
    )
    return [spdx_id, *(prefix + version for prefix in prefixes)]


def _cc_names(conditions: str, full_name: str, version: str) -> list[str]:
    full_name = (
        full_name if version == "4.0" else full_name.replace("Derivatives", "Derivs")
    )
    return [f"CC {conditions} {version}", f"Creative Commons {full_name} {version}"]


# SPDX identifier -> (category, *names used in notices).
_LICENSE_NAMES = {
    "MIT": ("permissive", "MIT License"),
    "Apache-2.0": (
        "permissive",
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0",
    ),
    "BSD-2-Clause": (
        "permissive",
        "BSD 2-Clause",
        "2-Clause BSD",
        "Simplified BSD License",
    ),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause", "3-Clause BSD", "New BSD License"),
    "ISC": ("permissive", "ISC License"),
    "Zlib": ("permissive", "zlib License"),
    "BSL-1.0": ("permissive", "Boost Software License, Version 1.0"),
    "Unlicense": ("permissive", "Unlicense"),
    "Artistic-1.0": ("permissive", "Artistic License 1.0"),
    "Artistic-2.0": ("permissive", "Artistic License 2.0"),
    "CC0-1.0": (
        "permissive",
        "CC0 1.0",
        "Creative Commons CC0",
        "Creative Commons Zero",
    ),
    "MPL-1.1": ("copyleft", "Mozilla Public License Version 1.1", "MPL 1.1"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "EPL-1.0": (
        "copyleft",
        "Eclipse Public License v1.0",
        "Eclipse Public License 1.0",
    ),
    "EPL-2.0": (
        "copyleft",
        "Eclipse Public License v. 2.0",
        "Eclipse Public License 2.0",
    ),
    **{
        spdx_id: ("copyleft", *_gnu_names(spdx_id, *info[:2]))
        for spdx_id, info in _GNU_LICENSES.items()
    },
    **{
        f"CC-{conditions}-{version}": (
            category,
            *_cc_names(conditions, full_name, version),
        )
        for conditions, (category, full_name) in _CC_CONDITIONS.items()
        for version in ("2.0", "3.0", "4.0")
    },
}

# Opening words of each full license text.
_LICENSE_TITLES = {
    "Apache-2.0": "Apache License Version 2.0, January 2004",
    "BSL-1.0": "Boost Software License - Version 1.0 - August 17th, 2003",
    "Artistic-2.0": "The Artistic License 2.0 Copyright",
    "CC0-1.0": "Creative Commons Legal Code CC0 1.0 Universal",
    "MPL-1.1": "Mozilla Public License Version 1.1 1. Definitions",
    "MPL-2.0": "Mozilla Public License Version 2.0 1. Definitions",
    **{
        spdx_id: "GNU {} License Version {}, {}".format(*info)
        for spdx_id, info in _GNU_LICENSES.items()
    },
    **{
        f"CC-{conditions}-4.0": f"Creative Commons {full_name} 4.0 International Public License"
        for conditions, (_, full_name) in _CC_CONDITIONS.items()
    },
}

_GNU_HEADER = """
    is free software: you can redistribute it and/or modify it under the terms of the GNU {}
    License as published by the Free Software Foundation, either version {} of the License, or (at
    your option) any later version."""
_BSD_CONDITIONS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain
    the above copyright notice, this list of conditions and the following disclaimer. 2.
    Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
# Each license's grant clause or standard file header.
_LICENSE_PASSAGES = {
    "MIT": """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software""",
    "Apache-2.0": """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
    "BSD-2-Clause": _BSD_CONDITIONS,
    "BSD-3-Clause": f"""{_BSD_CONDITIONS}
        3. Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written
        permission.""",
    "ISC": """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    "MPL-2.0": """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
        copy of the MPL was not distributed with this file""",
    "Zlib": """
        Permission is granted to anyone to use this software for any purpose, including commercial
        applications, and to alter it and redistribute it freely""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
    "Artistic-1.0": """
        The intent of this document is to state the conditions under which a Package may be copied,
        such that the Copyright Holder maintains some semblance of artistic control""",
}


def _generate_templates() -> Iterator[LicenseTemplate]:
    yield LicenseTemplate("All-Rights-Reserved", "reserved", "All rights reserved")
    for spdx_id, (category, *names) in _LICENSE_NAMES.items():
        notices = (f"{prefix} {name}" for name in names for prefix in _NOTICE_PREFIXES)
        for text in (
            *notices,
            f"SPDX-License-Identifier: {spdx_id}",
            _LICENSE_TITLES.get(spdx_id, ""),
        ):
            # Require an exact match, since changing one word could identify a different license.
            if len(re.findall(r"\w+", text)) >= 3:
                yield LicenseTemplate(spdx_id, category, text, required=text)
        if spdx_id in _LICENSE_PASSAGES:
            yield LicenseTemplate(spdx_id, category, _LICENSE_PASSAGES[spdx_id])
        if "GPL" in spdx_id:
            name, version, _ = _GNU_LICENSES[spdx_id]
            header = _GNU_HEADER.format(name, version)
            yield LicenseTemplate(
                spdx_id, category, header, required=f"either version {version}"
            )


TEMPLATES = tuple(_generate_templates())
