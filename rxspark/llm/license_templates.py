"""Default notice templates and full license texts for the license scan."""

from importlib.resources import files

# Common one-line notices, plus a distinctive passage from each license or its standard header.
# Keys are SPDX identifiers, except for "All rights reserved", which has none.
# Variants start close to the license name, so that their leading words cannot match on their own.
_NOTICES = {
    "AGPL-3.0": (
        "Licensed under the GNU Affero General Public License, version 3",
        "terms of the GNU Affero General Public License, version 3",
        "Affero General Public License v3",
        "under the AGPLv3",
        "under the GNU AGPL v3",
        "under the AGPL-3.0",
        "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0",
        "under the Apache License 2.0",
        "under the Apache 2.0 License",
        "Licensed under Apache 2.0",
        "of the Apache License 2.0",
        "of the Apache License, Version 2",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        "Licensed under the BSD 2-Clause License",
        "the 2-Clause BSD License",
        "of the BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-3-Clause": (
        "Licensed under the BSD 3-Clause License",
        "the 3-Clause BSD License",
        "of the BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-ND-4.0": (
        "Licensed under CC BY-NC-ND 4.0",
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "Licensed under CC BY-NC-SA 4.0",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND-4.0": (
        "Licensed under CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC0-1.0": (
        "CC0 1.0 Universal Public Domain Dedication",
        "under CC0 1.0",
        "under the CC0 1.0",
    ),
    "GPL-2.0": (
        "Licensed under the GNU General Public License, version 2",
        "terms of the GNU General Public License, version 2",
        "the GNU General Public License as published by the Free Software Foundation, either version 2",
        "GNU General Public License v2",
        "under the GPLv2",
        "under the GNU GPL v2",
        "under the GPL-2.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; "
        "either version 2 of the License",
    ),
    "GPL-3.0": (
        "Licensed under the GNU General Public License, version 3",
        "terms of the GNU General Public License, version 3",
        "the GNU General Public License as published by the Free Software Foundation, either version 3",
        "GNU General Public License v3",
        "under the GPLv3",
        "under the GNU GPL v3",
        "under the GPL-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    "LGPL-2.1": (
        "Licensed under the GNU Lesser General Public License, version 2.1",
        "terms of the GNU Lesser General Public License, version 2.1",
        "Lesser General Public License v2.1",
        "under the LGPLv2.1",
        "under the GNU LGPL v2.1",
        "under the LGPL-2.1",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; "
        "either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "Licensed under the GNU Lesser General Public License, version 3",
        "terms of the GNU Lesser General Public License, version 3",
        "Lesser General Public License v3",
        "under the LGPLv3",
        "under the GNU LGPL v3",
        "under the LGPL-3.0",
        "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, "
        "either version 3 of the License",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "under the MIT License",
        "under MIT License",
        "terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "the Mozilla Public License 2.0",
        "Mozilla Public License, version 2.0",
        "under the MPL 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
        "under the Unlicense",
    ),
}

# Add the SPDX-License-Identifier tag used in source file headers to each SPDX license.
NOTICE_TEMPLATES = {
    name: (
        notices
        if name.startswith("LicenseRef-")
        else (*notices, f"SPDX-License-Identifier: {name}")
    )
    for name, notices in _NOTICES.items()
}

# Full license texts, loaded from files named after their SPDX identifiers.
FULL_LICENSE_TEXTS = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in files("rxspark.llm").joinpath("license_texts").iterdir()
    if file.name.endswith(".txt")
}

ALL_TEMPLATES = NOTICE_TEMPLATES | {
    name: (*NOTICE_TEMPLATES[name], text) for name, text in FULL_LICENSE_TEXTS.items()
}
