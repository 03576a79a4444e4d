-- Notices by which texts state their licence, in the licences' own customary words.
-- Where a text also holds a notice that extends another licence, the other licence doesn't count.
SELECT * FROM VALUES
  ('MIT', 'Released under the MIT License.', NULL),
  ('MIT', 'Licensed under the MIT license.', NULL),
  ('MIT', 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction', NULL),
  ('Apache-2.0', 'Licensed under the Apache License, Version 2.0.', NULL),
  ('Apache-2.0', 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.', NULL),
  ('GPL-2.0', 'This work is licensed under the GNU General Public License, version 2.', NULL),
  ('GPL-3.0', 'This work is licensed under the GNU General Public License, version 3.', NULL),
  ('GPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.', NULL),
  ('GPL-2.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version.', NULL),
  ('LGPL-2.1', 'This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.', NULL),
  ('LGPL-2.1', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1 of the License, or (at your option) any later version.', NULL),
  ('LGPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.', NULL),
  ('LGPL-3.0', 'This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.', NULL),
  ('AGPL-3.0', 'This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.', NULL),
  ('LGPL-3.0', 'This work is licensed under the GNU Lesser General Public License, version 3.', NULL),
  ('AGPL-3.0', 'This work is licensed under the GNU Affero General Public License, version 3.', NULL),
  ('MPL-2.0', 'This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.', NULL),
  ('BSD-3-Clause', 'Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.', NULL),
  ('BSD-2-Clause', 'Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met', NULL),
  ('BSD-3-Clause', 'Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.', 'BSD-2-Clause'),
  ('0BSD', 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted', NULL),
  ('ISC', 'Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies', NULL),
  ('EPL-1.0', 'This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution', NULL),
  ('EPL-2.0', 'This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/', NULL),
  ('EPL-2.0', 'Eclipse Public License - v 2.0', NULL),
  ('Apache-2.0', 'Apache License Version 2.0, January 2004', NULL),
  ('GPL-2.0', 'GNU GENERAL PUBLIC LICENSE Version 2, June 1991', NULL),
  ('GPL-3.0', 'GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007', NULL),
  ('LGPL-3.0', 'GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007', NULL),
  ('AGPL-3.0', 'GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007', NULL),
  ('Unlicense', 'This is free and unencumbered software released into the public domain.', NULL),
  ('CC0-1.0', 'Licensed under CC0 1.0.', NULL),
  ('CC-BY-4.0', 'Licensed under CC BY 4.0.', NULL),
  ('CC-BY-SA-4.0', 'Licensed under CC BY-SA 4.0.', NULL),
  ('CC-BY-NC-4.0', 'Licensed under CC BY-NC 4.0.', NULL),
  ('CC-BY-NC-4.0', 'This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.', NULL),
  ('CC-BY-4.0', 'This work is licensed under a Creative Commons Attribution 4.0 International License.', NULL)
AS notices(license, notice, extends)
