"""Reference data for license detection: license family names and excerpts from their standard notices."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A group of licenses with similar terms.

    Attributes:
        name: Label used to report the family.
        titles: License names and identifiers that appear in notices.
        passages: Standard sentences or fragments quoted in notices.
    """

    name: str
    titles: tuple[str, ...]
    passages: tuple[str, ...] = ()


LICENSE_FAMILIES = (
    LicenseFamily(
        "Apache",
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0 License",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
            "compliance with the License.",
            "Unless required by applicable law or agreed to in writing, software distributed under the License is "
            'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND',
        ),
    ),
    LicenseFamily(
        "BSD",
        ("BSD License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
        (
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
            "following disclaimer.",
        ),
    ),
    LicenseFamily(
        "MIT",
        ("MIT License", "MIT Licence", "Expat License"),
        (
            "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies or substantial "
            "portions of the Software.",
        ),
    ),
    LicenseFamily(
        "MPL",
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    LicenseFamily(
        "GPL",
        (
            "GNU General Public License",
            "GNU General Public License, version 3",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",
        ),
    ),
    LicenseFamily(
        "LGPL",
        (
            "GNU Lesser General Public License",
            "GNU Library General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
            "Lesser General Public License as published by the Free Software Foundation",
        ),
    ),
    LicenseFamily(
        "AGPL",
        (
            "GNU Affero General Public License",
            "GNU Affero General Public License, version 3",
            "GNU AGPL",
            "AGPL-3.0",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "Affero General Public License as published by the Free Software Foundation",
        ),
    ),
    LicenseFamily(
        "CC-BY",
        (
            "CC BY 3.0",
            "CC BY 4.0",
            "Creative Commons Attribution License",
            "Creative Commons Attribution 4.0",
        ),
    ),
    LicenseFamily(
        "CC-BY-SA",
        ("CC BY-SA", "CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike"),
    ),
    LicenseFamily(
        "CC-BY-ND",
        ("CC BY-ND", "CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives"),
    ),
    LicenseFamily(
        "CC-BY-NC",
        (
            "CC BY-NC",
            "CC BY-NC 4.0",
            "CC BY-NC-SA",
            "CC BY-NC-ND",
            "Creative Commons Attribution-NonCommercial",
        ),
    ),
    LicenseFamily(
        "public-domain",
        ("CC0 1.0", "Creative Commons Zero", "Public Domain Dedication"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is in the public domain.",
        ),
    ),
    LicenseFamily(
        "proprietary",
        (),
        (
            "All rights reserved.",
            "Copyright by the publisher. All rights reserved.",
            "Proprietary and confidential.",
            "No part of this publication may be reproduced without the prior written permission of the publisher.",
        ),
    ),
)

# Common notice wordings, with a placeholder for the license title.
NOTICE_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This project is distributed under the terms of the {}.",
    "Text is available under the {}; additional terms may apply.",
    "Use of this source code is governed by a {} that can be found in the LICENSE file.",
)

# Synthetic examples that share vocabulary with notices but do not declare any of the licenses above.
HARD_NEGATIVES = (
    "License",
    "She studied at MIT before she got her driving license.",
    "The Apache lived in the mountains, far from any general store.",
    "The general public may apply for a fishing license at the town hall.",
    "All seats are reserved, and the rights of way are marked on the map.",
    "He was released under the terms of an amnesty.",
    "This work is licensed under the terms agreed with each customer.",
    "Licensed under the laws of the state, the clinic opened in May.",
    "Version 2.0 of the software was released, and version 3.0 or 4.0 will follow.",
    "Creative people met on the commons to discuss the attribution of a painting.",
    "Permission to enter is granted free of charge to any person with a ticket.",
    "The gnu is a lesser known antelope, as the public library will tell you.",
    "Send a copy of this file by mail, and cc the publisher.",
    "The source code of this program is available, and the project is distributed widely.",
    "A public domain name was registered by the foundation.",
)
