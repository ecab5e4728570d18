"""Common licence notices, as (licence, notice) pairs. Licences are named by SPDX identifier."""

# Creative Commons licence conditions: abbreviation -> full name.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# GNU licences: SPDX identifier -> (title, version).
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

NOTICES = (
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *(
        (f"CC-{abbreviation}-4.0", f"Licensed under CC {abbreviation} 4.0.")
        for abbreviation in _CREATIVE_COMMONS
    ),
    *(
        (
            f"CC-{abbreviation}-4.0",
            f"Creative Commons {full_name} 4.0 International License",
        )
        for abbreviation, full_name in _CREATIVE_COMMONS.items()
    ),
    *(
        (spdx_id, f"Licensed under the {title}, version {version}.")
        for spdx_id, (title, version) in _GNU.items()
    ),
    *(
        (
            spdx_id,
            f"under the terms of the {title} as published by the Free Software Foundation, either version {version}",
        )
        for spdx_id, (title, version) in _GNU.items()
    ),
)
